"""Size-limited training samples and the optimiser shared by the small NumPy models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.llm.columns import sanitized_text, seeded_row_hash, text_or_empty
from linkwalk.operators.skew import skew_aware_join
from linkwalk.runtime.lineage import discard, materialize

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text bytes of a classifier's training sample."""

    rows: int = 10_000
    bytes: int = 48 << 20


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Parameters):
        self.parameters = parameters
        self._means = {name: np.zeros_like(array) for name, array in parameters.items()}
        self._squares = {
            name: np.zeros_like(array) for name, array in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            # The offset keeps the moments of unused weights from decaying into slow denormal numbers.
            gradient = gradient + 1e-15
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weight_matrix(rng: np.random.Generator, n_in: int, *n_out: int) -> np.ndarray:
    """Initialise random weights scaled to preserve the input variance."""
    return rng.normal(0, n_in**-0.5, (n_in, *n_out)).astype(np.float32)


def aggregate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Aggregate to one ``label`` per ``doc_id``: 1 if any row is 1. Values other than 0 and 1 are ignored."""
    label = F.col(column).cast("int")
    valid_labels = labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def build_text_index(docs: DataFrame, seed: int, *columns: Column | str) -> DataFrame:
    """Materialize a narrow sampling index with one row per document, so texts are scanned only twice.

    It contains ``columns``, the text's ``size`` and seeded hash (``draw``), and a row hash (``row``).
    """
    sampling_hash = F.xxhash64(F.lit(seed), text_or_empty())
    size = F.octet_length(text_or_empty())
    return materialize(
        docs.select(
            *columns,
            sampling_hash.alias("draw"),
            size.alias("size"),
            seeded_row_hash().alias("row"),
        )
    )


def deduplicate_texts(
    text_index: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Reduce a text index to one row per distinct text, computing ``aggregates`` over its duplicates."""
    return text_index.groupBy(*by, "draw", "size").agg(
        F.min("row").alias("row"), *aggregates
    )


def join_text_labels(
    text_index: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join labels to a text index and deduplicate by text; ``label`` is 1 if any duplicate is positive.

    A ``left`` join also keeps unlabelled texts. Labels for documents not in the index are ignored.
    """
    labelled = skew_aware_join(text_index, labels, ["doc_id"], how)
    return materialize(deduplicate_texts(labelled, F.max("label").alias("label")))


def sample_within_limit(texts: DataFrame, limit: SampleLimit) -> pa.Table:
    """Sample ``deduplicate_texts`` output in hash (``draw``) order, up to the row and byte limits.

    Texts that exceed the remaining byte budget are skipped, and sampling continues. Only the lowest
    hashes are collected, enough for twice the row limit, so driver memory does not grow with the table.
    """
    candidates = (
        texts.where(
            F.col("draw") <= sampling_hash_threshold(2 * limit.rows, texts.count())
        )
        .toArrow()
        .sort_by("draw")
    )
    selected_indices = []
    remaining_bytes = limit.bytes
    for index, size in enumerate(candidates["size"].to_pylist()):
        if size <= remaining_bytes and len(selected_indices) < limit.rows:
            selected_indices.append(index)
            remaining_bytes -= size
    return candidates.take(pa.array(selected_indices, pa.int64()))


def sampling_hash_threshold(sample_size: int, n_texts: int) -> int:
    """Return an inclusive hash threshold for sampling ``sample_size`` of ``n_texts`` texts.

    It oversamples slightly so that the sample size is reached with high probability.
    """
    fraction = min(1, (sample_size + 7 * sample_size**0.5 + 30) / max(n_texts, 1))
    return int(fraction * 2**64) - 2**63 - 1


def fetch_texts(docs: DataFrame, sample: pa.Table) -> DataFrame:
    """Join sampled index rows to their full ``text`` and repartition across all cores."""
    spark = docs.sparkSession
    texts = docs.where(F.lit(len(sample) > 0)).select(
        seeded_row_hash().alias("row"), "text"
    )
    sampled_texts = texts.join(
        F.broadcast(spark.createDataFrame(sample)), "row"
    ).withColumn("text", sanitized_text())
    return sampled_texts.distinct().repartition(spark.sparkContext.defaultParallelism)


def sample_texts(docs: DataFrame, limit: SampleLimit, seed: int) -> DataFrame:
    """Sample distinct, untruncated texts by seeded hash, up to the limit."""
    text_index = build_text_index(docs, seed)
    sample = sample_within_limit(deduplicate_texts(text_index), limit)
    discard(text_index)
    return fetch_texts(docs, sample).select("text")
