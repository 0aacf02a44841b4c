"""Parse node and edge entries from a single GML document. Graph validation is done in Spark."""

from __future__ import annotations

import re
import sys

# Matches a string, a comment, a bracket, a bare word or number, or an unterminated quote.
_TOKEN = re.compile(r'"[^"\n]*"|#[^\n]*|[\[\]]|[^\s\[\]"#]+|"')
_KEY = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_SCALAR = re.compile(
    r'"[^"]*"|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[Ee][+-]?[0-9]+)?'
)
_INTEGER = re.compile(r"([+-]?)([0-9]+)")
_ENTITY = re.compile(r"&(?:(amp|quot|lt|gt)|#0*([0-9]{1,7})|#x0*([0-9A-Fa-f]{1,6}));")
# Named character entities supported in GML strings.
_NAMED_ENTITIES = {"amp": "&", "quot": '"', "lt": "<", "gt": ">"}

ENTRIES_SCHEMA = """struct<
    directed: boolean,
    multigraph: boolean,
    nodes: array<struct<node_id: string, label: string, club: string, attributes: map<string, string>>>,
    edges: array<struct<src: string, dst: string, weight: double>>
>"""

#: Key-value pairs, where each value is a raw scalar token (including quotes) or a nested list of pairs.
Pairs = list[tuple[str, "str | Pairs"]]


def graph_entries(text: str | None) -> dict | None:
    """Parse ``text`` into an ``ENTRIES_SCHEMA`` dict, or ``None`` if it is not GML with exactly one graph.

    IDs, labels, endpoints and weights that are missing, unknown or of the wrong type become null.
    """
    graphs = [value for key, value in _parse_pairs(text or "") or () if key == "graph"]
    if len(graphs) != 1 or isinstance(graphs[0], str):
        return None
    graph_fields = _fields(graphs[0])
    nodes = [_parse_node(_fields(value)) for key, value in graphs[0] if key == "node"]
    labels_by_id = {node["node_id"]: node["label"] for node in nodes}
    return {
        "directed": _normalize_integer(graph_fields.get("directed")) == "1",
        "multigraph": _normalize_integer(graph_fields.get("multigraph")) == "1",
        "nodes": nodes,
        "edges": [
            _parse_edge(_fields(value), labels_by_id)
            for key, value in graphs[0]
            if key == "edge"
        ],
    }


def _parse_pairs(text: str) -> Pairs | None:
    stack: list[Pairs] = [[]]
    key = None
    for token in _TOKEN.findall(text):
        if token[0] == "#":
            continue
        if key is None:
            if token == "]" and len(stack) > 1:
                stack.pop()
            elif _KEY.fullmatch(token):
                key = token
            else:
                return None
            continue
        if token == "[":
            stack[-1].append((key, nested := []))
            stack.append(nested)
        elif _SCALAR.fullmatch(token):
            stack[-1].append((key, token))
        else:
            return None
        key = None
    return stack[0] if key is None and len(stack) == 1 else None


def _fields(value: str | Pairs) -> dict:
    """Convert a list of pairs to a dict, keeping the first value for each key."""
    return {} if isinstance(value, str) else dict(reversed(value))


def _parse_node(fields: dict) -> dict:
    scalars = sorted((k, v) for k, v in fields.items() if isinstance(v, str))
    attributes = [
        (k, _parse_string(v) if v[0] == '"' else v)
        for k, v in scalars
        if k not in ("id", "label")
    ]
    return {
        "node_id": _normalize_integer(fields.get("id")),
        "label": _parse_string(fields.get("label")),
        "club": _parse_string(fields.get("club")),
        "attributes": attributes,
    }


def _parse_edge(fields: dict, labels_by_id: dict) -> dict:
    weight = fields.get("weight", "1")
    return {
        "src": labels_by_id.get(_normalize_integer(fields.get("source"))),
        "dst": labels_by_id.get(_normalize_integer(fields.get("target"))),
        "weight": (
            float(weight) if isinstance(weight, str) and weight[0] != '"' else None
        ),
    }


def _normalize_integer(value: str | Pairs | None) -> str | None:
    """Return the canonical string form of an integer of any size, or ``None`` for non-integers."""
    match = _INTEGER.fullmatch(value) if isinstance(value, str) else None
    if not match:
        return None
    digits = match[2].lstrip("0")
    return match[1].strip("+") + digits if digits else "0"


def _parse_string(value: str | Pairs | None) -> str | None:
    if isinstance(value, str) and value[0] == '"':
        return _ENTITY.sub(_decode_entity, value[1:-1])
    return None


def _decode_entity(entity: re.Match) -> str:
    name, decimal, hexadecimal = entity.groups()
    if name:
        return _NAMED_ENTITIES[name]
    code_point = int(decimal) if decimal else int(hexadecimal, 16)
    return (
        chr(code_point)
        if code_point <= sys.maxunicode and not 0xD800 <= code_point <= 0xDFFF
        else entity[0]
    )
