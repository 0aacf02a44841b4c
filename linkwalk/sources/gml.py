"""Load a collection of GML documents, each containing one graph.

GML is not splittable, so parallelism depends on the number of documents. Load a single very large
graph from an edge table instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linkwalk.functions.numbers import is_amount
from linkwalk.functions.slices import slice_by_size
from linkwalk.graph import Graph
from linkwalk.operators.build import (
    add_reverse_edges,
    merge_edges,
    canonicalize_endpoints,
)
from linkwalk.operators.skew import ensure_min_partitions
from linkwalk.runtime.lineage import materialize
from linkwalk.sources.gml_text import ENTRIES_SCHEMA, graph_entries

OK = "ok"
# Parse in chunks: as Python objects, entries use many times the memory of their source text.
_CHUNK_CHARS = 1 << 18


@dataclass(frozen=True)
class GmlCollection:
    """Validated GML documents, one per row, with a ``key``, a ``status`` and, if valid, parsed entries.

    Invalid documents produce no vertices or edges and never fail the job.
    """

    documents: DataFrame
    key: str

    def materialized(self) -> GmlCollection:
        """Return a materialized copy, so documents are parsed only once when several tables are used."""
        return replace(self, documents=materialize(self.documents))

    @property
    def report(self) -> DataFrame:
        """Each document's status and, if valid, its graph flags and raw node and edge counts."""
        counts = [
            F.array_size(name).cast("long").alias(f"n_{name}")
            for name in ("nodes", "edges")
        ]
        return self.documents.select(
            self.key, "status", "directed", "multigraph", *counts
        )

    @property
    def rejected(self) -> DataFrame:
        """The key and rejection ``reason`` of each invalid document."""
        invalid_df = self.documents.where(F.col("status") != OK)
        return invalid_df.select(self.key, F.col("status").alias("reason"))

    @property
    def vertices(self) -> DataFrame:
        """Vertices with ``label``, ``node_id`` (null on overflow), scalar ``attributes`` and string ``club``."""
        nodes = self.documents.select(self.key, F.inline("nodes"))
        return nodes.withColumn("node_id", F.col("node_id").try_cast("bigint"))

    @property
    def edges(self) -> DataFrame:
        """Edges merged to one row per label pair, with ``weight`` and the graph's ``directed`` flag."""
        raw_edges = self.documents.select(self.key, "directed", F.inline("edges"))
        merged = merge_edges(
            canonicalize_endpoints(raw_edges, ~F.col("directed")),
            by=[self.key, "directed"],
        )
        return merged.select(self.key, "src", "dst", "weight", "directed")

    @property
    def graph(self) -> Graph:
        """All graphs as one collection, with labels as vertex IDs and undirected edges in both directions."""
        directed_edges = add_reverse_edges(self.edges, ~F.col("directed")).drop(
            "directed"
        )
        vertices = self.vertices.withColumnRenamed("label", "id")
        return Graph(directed_edges, vertices, by=(self.key,), all_listed=True)


def gml_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load ``.gml`` files as ``graph_id`` (the path) and ``text`` (null if not valid UTF-8)."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.gml", recursiveFileLookup=True
    )
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return files_df.select(F.col("path").alias("graph_id"), text.alias("text"))


def read_gml(
    documents: DataFrame, skip_lines: int = 0, key: str = "graph_id"
) -> GmlCollection:
    """Parse a DataFrame of ``key`` and GML ``text``, skipping each document's first ``skip_lines`` lines."""
    return GmlCollection(
        validate_gml(ensure_min_partitions(documents.select(key, "text")), skip_lines),
        key,
    )


def validate_gml(documents: DataFrame, skip_lines: int) -> DataFrame:
    """Replace each row's ``text`` with a validation ``status`` and, if valid, its parsed entries.

    The status is the first match among ``bad_syntax``, ``bad_node``, ``repeated_node``,
    ``unknown_end``, ``bad_weight`` and ``repeated_edge``, or ``ok`` if none applies.
    """
    schema = DataType.fromDDL(ENTRIES_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return stream_entries(batches, arrow_type)

    body = (
        F.get(F.split("text", "\n", skip_lines + 1), skip_lines)
        if skip_lines
        else F.col("text")
    )
    # The UDF is marked nondeterministic only to stop the optimizer from evaluating it twice per document.
    parsed_df = documents.withColumn("graph", parse_entries.asNondeterministic()(body))
    validated_df = parsed_df.withColumn("status", _validation_status(F.col("graph")))
    fields = {
        name: F.when(F.col("status") == OK, F.col("graph")[name])
        for name in schema.names
    }
    return validated_df.withColumns(fields).drop("text", "graph")


def stream_entries(
    batches: Iterator[pa.Array], arrow_type: pa.DataType
) -> Iterator[pa.Array]:
    """Yield ``read_entries`` results in small chunks, regardless of the input batch size."""
    for texts in batches:
        for chunk in slice_by_size(
            texts, pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_CHARS
        ):
            yield read_entries(chunk, arrow_type)


def read_entries(
    texts: pa.Array, arrow_type: pa.DataType, max_chars: int = _CHUNK_CHARS
) -> pa.Array:
    """Parse each document with ``graph_entries``, flushing to Arrow whenever ``max_chars`` is reached."""
    chunks, graphs, n_chars = [], [], 0
    for scalar in texts:
        text = scalar.as_py() or ""
        graphs.append(graph_entries(text))
        n_chars += len(text)
        if n_chars >= max_chars:
            chunks.append(pa.array(graphs, arrow_type))
            graphs, n_chars = [], 0
    return pa.concat_arrays([*chunks, pa.array(graphs, arrow_type)])


def _validation_status(graph: Column) -> Column:
    nodes, edges = graph["nodes"], graph["edges"]

    def build_edge_key(edge: Column) -> Column:
        endpoints = F.array(edge["src"], edge["dst"])
        endpoints = F.when(graph["directed"], endpoints).otherwise(
            F.sort_array(endpoints)
        )
        # String keys allow hash-based comparison; the length prefix makes the label boundary unambiguous.
        return F.concat_ws(":", F.length(endpoints[0]).cast("string"), endpoints)

    return (
        F.when(graph.isNull(), "bad_syntax")
        .when(
            F.exists(nodes, lambda n: n["node_id"].isNull() | n["label"].isNull()),
            "bad_node",
        )
        .when(
            _has_duplicates(nodes["node_id"]) | _has_duplicates(nodes["label"]),
            "repeated_node",
        )
        .when(
            F.exists(edges, lambda e: e["src"].isNull() | e["dst"].isNull()),
            "unknown_end",
        )
        .when(F.exists(edges, lambda e: ~is_amount(e["weight"])), "bad_weight")
        .when(
            ~graph["multigraph"] & _has_duplicates(F.transform(edges, build_edge_key)),
            "repeated_edge",
        )
        .otherwise(OK)
    )


def _has_duplicates(values: Column) -> Column:
    return F.size(F.array_distinct(values)) < F.size(values)
