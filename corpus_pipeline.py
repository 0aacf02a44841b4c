"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
Every stage except sharding returns a subset of its input rows and preserves all columns, including extra ones.
Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.llm.decontamination import find_contamination
from linkwalk.llm.mixing import mix_sources
from linkwalk.llm.queries import N_SHARDS, RECIPE, read_table
from linkwalk.llm.sharding import shard_documents
from linkwalk.llm.simhash import drop_near_duplicates
from linkwalk.llm.toxicity import score_toxicity, train_toxicity
from linkwalk.operators.skew import ensure_min_partitions
from linkwalk.runtime.lineage import discard, materialize

#: Token budget for the mixture, as a fraction of the cleaned corpus. No document is repeated.
MIXTURE_BUDGET_FRACTION = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and drop those predicted toxic. Keep all rows if there are no labels."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(_pack_document(ensure_min_partitions(docs), "text"), model)
    return _unpack_document(scored.where(F.col("predicted") == 0))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and SimHash near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark."""
    flagged = find_contamination(
        _pack_document(docs, "doc_id", "text"), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_document(flagged.where(~F.col("contaminated")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains, languages and sources that exceed their target weights. Nulls count as "other"."""
    packed = _pack_document(docs, "doc_id", "text", "lang", "source")
    return _unpack_document(
        mix_sources(packed, RECIPE, MIXTURE_BUDGET_FRACTION, max_epochs=1).documents
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes, adding or overwriting ``size``, ``shard`` and ``slot``."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def _pack_document(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Copy each row into a ``document`` struct so that operator output cannot overwrite its columns."""
    return docs.select(*required_cols, F.struct("*").alias("document"))


def _unpack_document(packed: DataFrame) -> DataFrame:
    return packed.select("document.*")
