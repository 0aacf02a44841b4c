"""Baseline unigram language model with add-one (Laplace) smoothing over exact word counts.

Text is split on ASCII whitespace, A-Z is lowercased, and each text ends with an end-of-sequence (EOS) token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches
from linkwalk.llm.columns import unique_column_name, text_or_empty
from linkwalk.operators.skew import skew_aware_join
from linkwalk.runtime.lineage import keep_and_measure, materialize

_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class WordCounts:
    """The count ``n`` of each ``word`` in a corpus, plus the total numbers of texts, words and distinct words."""

    table: DataFrame
    n_texts: int
    n_words: int
    n_different: int

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts

    def most_common(self, limit: int) -> pa.Table:
        """Return the short words above a count threshold chosen to yield at most ``limit`` rows.

        The threshold comes from a histogram, which is small: N words have fewer than sqrt(2N) distinct counts.
        """
        short_words_df = self.table.where(F.octet_length("word") <= _COMMON_WORD_BYTES)
        histogram = (
            short_words_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        excluded_counts = histogram["n"].to_numpy()[
            np.cumsum(histogram["count"].to_numpy()) > limit
        ]
        return short_words_df.where(
            F.col("n") > int(excluded_counts.max(initial=0))
        ).toArrow()


def count_words(docs: DataFrame) -> WordCounts:
    """Count words across all documents, pre-aggregating each batch to avoid skew from frequent words."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            texts = batches.sanitize_utf8(batch["text"])
            words = [
                batches.split_words(chunk).values
                for chunk in batches.iter_chunks(texts)
            ]
            counts = pc.value_counts(pa.chunked_array(words, pa.string()))
            yield pa.record_batch(
                {"word": counts.field("values"), "n": counts.field("counts")}
            )

    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word string, n bigint"
    )
    counts_df, metrics = keep_and_measure(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")),
        F.sum("n").alias("n_words"),
        F.count("*").alias("n_different"),
        keep=materialize,
    )
    return WordCounts(
        counts_df, docs.count(), metrics["n_words"] or 0, metrics["n_different"]
    )


def score_words(encoded_df: DataFrame, counts: WordCounts) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and the log10 probability ``base_score``.

    Null or empty text has only the EOS token. If ``counts`` is empty, every score is 0.

    Args:
        encoded_df: Output of ``encode_corpus`` built with the same counts. Only the rare words are shuffled.
    """
    rare_stats_col = unique_column_name(encoded_df, "tail")
    rare_words_df = encoded_df.select("row_key", F.explode("rare_words").alias("word"))
    rare_counts_df = skew_aware_join(rare_words_df, counts.table, ["word"])
    rare_stats = F.struct(
        F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("log_counts")
    )

    has_eos = int(counts.n_texts > 0)
    n_words = F.col("n_words")
    log_counts = F.col("common_log_counts") + F.zeroifnull(
        F.col(rare_stats_col)["log_counts"]
    )
    log_total = math.log10(counts.n_tokens + counts.n_different + has_eos + 1)
    scores = {
        "n_tokens": n_words + 1,
        "n_known": F.col("n_known")
        + F.zeroifnull(F.col(rare_stats_col)["n"])
        + has_eos,
        "base_score": log_counts
        + math.log10(counts.n_texts + 1)
        - (n_words + 1) * log_total,
    }
    base_df = encoded_df.withColumn("n_known", n_words - F.size("rare_words"))
    joined_df = base_df.join(
        rare_counts_df.groupBy("row_key").agg(rare_stats.alias(rare_stats_col)),
        "row_key",
        "left",
    )
    return joined_df.withColumns(scores).drop(rare_stats_col)
