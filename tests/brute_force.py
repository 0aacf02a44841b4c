"""Plain single-machine statements of what the library computes. They share no code with it."""

import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

DAMPINGS = (0.8, 0.85, 0.9, 0.95, 0.99)


def table(folder, name):
    columns = pq.read_table(f"{folder}/{name}.parquet").columns
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def is_amount(value):
    return value is not None and math.isfinite(value) and value >= 0


def filter_valid_edges(rows):
    filled = [
        (src, dst, 1.0 if weight is None else weight, *rest)
        for src, dst, weight, *rest in rows
    ]
    return [row for row in filled if None not in row[:2] and is_amount(row[2])]


@dataclass
class Network:
    nodes: list
    arcs: dict

    @classmethod
    def of(cls, rows, listed=(), directed=True):
        arcs = defaultdict(float)
        for src, dst, weight, *_ in filter_valid_edges((*row, None) for row in rows):
            for arc in {(src, dst), (src, dst) if directed else (dst, src)}:
                arcs[arc] += weight
        return cls(sorted({*listed, *(end for arc in arcs for end in arc)}), dict(arcs))

    def pruned(self):
        kept = {src for src, _ in self.arcs}
        return Network(
            sorted(kept), {arc: w for arc, w in self.arcs.items() if arc[1] in kept}
        )

    def degrees(self, direction):
        return Counter(arc[direction.startswith("in")] for arc in self.arcs)

    def successors(self):
        following = {node: set() for node in self.nodes}
        for src, dst in self.arcs:
            following[src].add(dst)
        return following


def links(folder):
    return Network.of(
        table(folder, "edges"), [row[0] for row in table(folder, "vertices")]
    )


def apply_edge_changes(folder):
    arcs, listed = dict(links(folder).arcs), [
        row[0] for row in table(folder, "vertices")
    ]
    for _, op, src, dst, weight, _ in sorted(
        table(folder, "edge_changes"), key=lambda c: (c[5], c[0])
    ):
        if op == "delete":
            arcs.pop((src, dst), None)
        elif op == "upsert":
            arcs |= {
                (src, dst): row[2] for row in filter_valid_edges([(src, dst, weight)])
            }
    return Network.of([(*arc, weight) for arc, weight in arcs.items()], listed)


def read_league_network(folder, listed=False):
    teams = [row[0] for row in table(folder, "teams")] if listed else ()
    return Network.of(table(folder, "games"), teams, directed=False)


def read_page_visits(folder):
    totals = defaultdict(float)
    for page, sheet, edition, score in table(folder, "score_sheets"):
        if (sheet, edition) == ("visits", 1) and is_amount(score):
            totals[page] += score
    return dict(totals)


@dataclass
class Run:
    scores: dict
    steps: list

    @property
    def outcome(self):
        return len(self.steps), self.steps[-1][-1]

    def normalized(self):
        total = sum(self.scores.values())
        return Run(
            {node: score / total for node, score in self.scores.items()}, self.steps
        )

    def rows(self, *before, with_gini=False):
        extra = [gini(self.scores.values())] if with_gini and self.scores else []
        return [
            (*before, node, score, *self.outcome, *extra)
            for node, score in self.scores.items()
        ]


def walk(
    net,
    d=0.85,
    limit=1000,
    spread="dangling",
    jump=None,
    retain=None,
    total=None,
    start=None,
):
    """Power iteration. ``jump`` and ``retain`` map vertices to weights."""
    n = len(net.nodes)
    if not n or jump == {} or retain == {}:
        return Run({}, [])
    place = {node: at for at, node in enumerate(net.nodes)}
    src, dst = (
        np.array([place[arc[end]] for arc in net.arcs], dtype=int) for end in (0, 1)
    )
    weight = np.array(list(net.arcs.values()), dtype=float)
    sent = np.bincount(src, weight, n)
    received = np.bincount(dst, weight, n)
    chance = np.divide(weight, sent[src], out=np.zeros(len(src)), where=sent[src] > 0)
    spreading = {
        "dangling": sent == 0,
        "no_inlinks": received == 0,
        "none": np.zeros(n, bool),
    }[spread]

    def shares(weights):
        values = (
            np.array([weights.get(node, 0) for node in net.nodes])
            if weights
            else np.ones(n)
        )
        return values / values.sum()

    landing = shares(jump)
    kept = shares(retain)
    scores = shares(start)
    steps = []
    while len(steps) < limit and not (steps and steps[-1][-1]):
        old = scores
        inflow = kept * old if retain else np.bincount(dst, old[src] * chance, n)
        mass = old.sum() if retain or spread == "no_inlinks" else 1
        scores = d * inflow + (d * old[spreading].sum() + (1 - d) * mass) * landing
        change = abs(scores - old)
        done = np.allclose(scores, old) if total is None else change.sum() < total
        figures = (change.sum(), np.linalg.norm(change), change.max(), scores.sum())
        steps.append((len(steps) + 1, *map(float, figures), bool(done)))
    return Run(dict(zip(net.nodes, scores.tolist(), strict=True)), steps)


def compute_exact_scores(net, d=0.85, jump=None):
    return walk(net, d, limit=5000, jump=jump, total=1e-13).scores


def compute_converged_scores(net, name, d=0.85):
    """The limit of a jump model's normalised scores."""
    if name == "traditional":
        return compute_exact_scores(net, d)
    degrees = net.degrees(name)
    kept = np.array([degrees[node] for node in net.nodes]) / len(net.arcs)
    scores = np.ones(len(net.nodes))
    for _ in range(5000):
        scores = d * kept * scores + (1 - d) * scores.mean()
        scores /= scores.sum()
    return dict(zip(net.nodes, scores.tolist(), strict=True))


def run_jump_model(net, name, d=0.85, limit=1000, spread="dangling"):
    if name.endswith("teleport"):
        return walk(net, d, limit, jump=dict(net.degrees(name))).normalized()
    if name.endswith("degree"):
        return walk(net, d, limit, "none", retain=dict(net.degrees(name))).normalized()
    return walk(net, d, limit, spread).normalized()


def by_messages(net):
    return walk(
        Network(net.nodes, dict.fromkeys(net.arcs, 1.0)),
        limit=100,
        spread="none",
        total=0.01,
    )


def gini(values):
    """From all pairs of distinct values."""
    distinct, counts = np.unique(list(values), return_counts=True)
    if not distinct.any():
        return None
    gaps = sum(
        c * (abs(distinct - value) @ counts)
        for value, c in zip(distinct, counts, strict=True)
    )
    return zero_if_negligible(gaps / (2 * counts.sum() * (distinct @ counts)))


def zero_if_negligible(value):
    return 0.0 if value < 1e-12 else float(value)


def find_reachable(following, start):
    found, waiting = {start}, [start]
    while waiting:
        fresh = following[waiting.pop()] - found
        found |= fresh
        waiting += fresh
    return found


def find_pairs_within_radius(points, radius):
    located = sorted(p for p in points if None not in p and all(map(math.isfinite, p)))
    ids, x, y = ([point[at] for point in located] for at in range(3))
    x, y = np.array(x), np.array(y)
    with np.errstate(over="ignore"):
        for a in range(len(ids)):
            distance = np.hypot(x - x[a], y - y[a])
            near = np.flatnonzero(distance <= radius)
            yield from ((ids[a], ids[b], float(distance[b])) for b in near if b > a)


@dataclass
class Document:
    status: str
    directed: bool = None
    multigraph: bool = None
    nodes: list = None
    entries: list = None

    def edges(self):
        merged = defaultdict(float)
        for *ends, weight in self.entries:
            merged[tuple(ends if self.directed else sorted(ends))] += weight
        return merged

    def network(self):
        return Network.of(
            self.entries, [node["label"] for node in self.nodes], self.directed
        )


class Number(str):
    """A GML number as it was written."""


def _parse_gml_pairs(text, at, nested):
    gap, pairs = re.compile(r"(?:\s|#.*)*+"), []
    scalar = re.compile(r'"(.*?)"|[-+]?[0-9.]+(?:[eE][-+]?\d+)?')
    named = {"amp": "&", "quot": '"', "lt": "<", "gt": ">"}
    while key := re.compile(r"[A-Za-z]\w*").match(
        text, at := gap.match(text, at).end()
    ):
        at = gap.match(text, key.end()).end()
        if text.startswith("[", at):
            value, at = _parse_gml_pairs(text, at + 1, True)
        elif not (found := scalar.match(text, at)):
            raise SyntaxError
        elif found[1] is None:
            value, at = Number(found[0]), found.end()
        else:
            entity = r"&(amp|quot|lt|gt|#\d+);"
            value = re.sub(
                entity, lambda m: named.get(m[1]) or chr(int(m[1][1:])), found[1]
            )
            at = found.end()
        pairs.append((key[0], value))
    if text[at : at + 1] != ("]" if nested else ""):
        raise SyntaxError
    return pairs, at + 1


def read_gml(text):
    try:
        (graph,) = [
            value
            for key, value in _parse_gml_pairs(text or "", 0, False)[0]
            if key == "graph"
        ]
    except (SyntaxError, ValueError):
        return Document("bad_syntax")
    nodes, edges = (
        [dict(v[::-1]) for k, v in graph if k == kind] for kind in ("node", "edge")
    )
    directed, multigraph = (
        dict(graph[::-1]).get(key) == "1" for key in ("directed", "multigraph")
    )
    if any(
        type(n.get("id")) is not Number or type(n.get("label")) is not str
        for n in nodes
    ):
        return Document("bad_node")
    labels = {node["id"]: node["label"] for node in nodes}
    if len(set(labels.values())) < len(nodes):
        return Document("repeated_node")
    if any(
        edge.get(end) not in labels for edge in edges for end in ("source", "target")
    ):
        return Document("unknown_end")
    weights = [edge.get("weight", Number(1)) for edge in edges]
    if not all(
        type(weight) is Number and is_amount(float(weight)) for weight in weights
    ):
        return Document("bad_weight")
    entries = [
        (labels[e["source"]], labels[e["target"]], float(e.get("weight", 1)))
        for e in edges
    ]
    document = Document("ok", directed, multigraph, nodes, entries)
    return (
        document
        if multigraph or len(document.edges()) == len(edges)
        else Document("repeated_edge")
    )


def read_valid_documents(folder):
    documents = {key: read_gml(text) for key, text in table(folder, "gml_docs")}
    return {
        key: document for key, document in documents.items() if document.status == "ok"
    }


def read_zip_members(content):
    """Name, size and text of every member, or ``None`` if the archive does not open."""
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = []
    for entry in archive.infolist():
        try:
            text = archive.read(entry).decode()
        except (zipfile.BadZipFile, UnicodeDecodeError):
            text = None
        members.append((entry.filename, entry.file_size, text))
    return members


def read_archive(content):
    if (members := read_zip_members(content)) is None:
        return Document("bad_zip")
    texts = [text for name, _, text in members if name.endswith(".gml")]
    if len(texts) != 1:
        return Document("not_one_gml")
    if texts[0] is None:
        return Document("bad_member")
    document = read_gml(texts[0].partition("\n")[2])
    return document if document.status == "ok" else Document("bad_gml")


def read_archived_networks(folder):
    """The pruned graph of each sound archive."""
    documents = {
        path: read_archive(content) for path, content in table(folder, "archives")
    }
    return {
        path: d.network().pruned() for path, d in documents.items() if d.status == "ok"
    }
