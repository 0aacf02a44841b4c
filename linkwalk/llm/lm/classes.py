"""Within-class token probabilities: the second factor of a class-based softmax (Goodman, 2001).

A full-vocabulary softmax would cost a hundred times as much as the rest of the network. Instead, the
network predicts a class, and exact corpus bigram counts give the token distribution within it. Bigrams of
two frequent tokens are looked up in an array. Bigrams with a rare token stay in a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches
from linkwalk.llm.columns import long_array
from linkwalk.llm.lm.subwords import unpack
from linkwalk.runtime.lineage import discard, materialize

#: The rank reserved for the end-of-text token, which also serves as the start-of-text token.
END = 0
_CHUNK_BYTES = 8 << 20
_PRIOR_PAIRS = 20.0
_CLUSTERING_PASSES = 20


@dataclass(frozen=True)
class TokenClasses:
    """Class assignments and within-class probabilities for the tokens of a corpus.

    Attributes:
        number_of_id: Each subword id's rank by descending frequency. Rare ids share the last rank.
        class_of: The class of each rank.
        log_share: Natural log-probability of the next token within its class, indexed by previous
            and next rank. Used when both tokens are frequent.
        log_prior: Log of each id's smoothing pseudocount, added to both seen and unseen bigrams.
        log_total: Log of the total count including pseudocounts, indexed by previous id and class.
    """

    number_of_id: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    log_prior: np.ndarray
    log_total: np.ndarray

    @property
    def end_id(self) -> int:
        return len(self.number_of_id) - 1

    @property
    def n_classes(self) -> int:
        return int(self.class_of.max()) + 1

    def log_shares(self, ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each token's within-class log-probability, excluding gains for rare-token bigrams."""
        log_probs = self.log_share.take(np.roll(ranks, 1) * len(self.class_of) + ranks)
        idx = _marked_pair_positions(ranks == len(self.class_of) - 1)
        log_probs[idx] = (
            self.log_prior.take(ids[idx])
            - self.log_total[ids[idx - 1], self.class_of.take(ranks[idx])]
        )
        return log_probs

    def rare_pairs(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the keys of the bigrams that contain a rare token, as one list per text."""
        idx = _marked_pair_positions(
            (self.number_of_id == len(self.class_of) - 1).take(ids)
        )
        keys = ids[idx - 1].astype(np.int64) * len(self.number_of_id) + ids[idx]
        return pa.ListArray.from_arrays(
            np.searchsorted(idx, batches.counts_to_offsets(lengths)).astype(np.int32),
            keys,
        )


def fit_classes(
    encoded: DataFrame, end_id: int, n_tokens: int, n_classes: int
) -> tuple[TokenClasses, DataFrame]:
    """Fit token classes and within-class probabilities from the bigram counts of ``subwords``.

    The driver collects at most ``n_tokens`` squared counts, plus a total for each id and class.

    Returns:
        The token classes, and a materialized table of every observed ``pair`` with a rare token and
        its ``gain`` in log10 probability relative to being unseen.
    """
    pair_counts = materialize(_count_pairs(encoded, end_id))
    totals = pair_counts.groupBy("next").agg(F.sum("n").alias("n")).toArrow()
    frequency = (
        np.bincount(totals["next"].to_numpy(), totals["n"].to_numpy(), end_id + 1)
        + 0.01
    )
    ids_by_frequency = np.append(end_id, np.argsort(-frequency[:-1], kind="stable"))
    n_tokens = min(n_tokens, end_id + 1)
    id_to_rank = np.minimum(np.argsort(ids_by_frequency), n_tokens - 1).astype(np.int32)

    ranks = long_array(id_to_rank)
    flat_index = (ranks[F.col("previous")] * n_tokens + ranks[F.col("next")]).alias(
        "cell"
    )
    sparse_counts = pair_counts.groupBy(flat_index).agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((n_tokens, n_tokens), np.float32)
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()

    rank_to_class = cluster_tokens(counts, n_classes)
    rank_freq = np.bincount(id_to_rank, frequency)
    counts += (
        _PRIOR_PAIRS * rank_freq / np.bincount(rank_to_class, rank_freq)[rank_to_class]
    ).astype(np.float32)
    counts /= _sum_by_class(counts, rank_to_class)[:, rank_to_class]

    id_to_class = rank_to_class[id_to_rank]
    prior = _PRIOR_PAIRS * frequency / np.bincount(id_to_class, frequency)[id_to_class]
    log_total = np.log(
        _count_next_classes(pair_counts, id_to_class) + _PRIOR_PAIRS
    ).astype(np.float32)
    gains = materialize(
        _rare_pair_gains(pair_counts, id_to_rank == n_tokens - 1, prior)
    )
    discard(pair_counts)
    log_probs = np.log(counts, out=counts)
    log_prior = np.log(prior).astype(np.float32)
    return (
        TokenClasses(id_to_rank, rank_to_class, log_probs, log_prior, log_total),
        gains,
    )


def cluster_tokens(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster tokens by their distribution of preceding tokens, using k-means with KL divergence."""
    rank_to_class = np.minimum(np.arange(len(counts)), n_classes - 1)
    for _ in range(_CLUSTERING_PASSES):
        totals = _sum_by_class(counts, rank_to_class) + 0.01
        log_likelihood = counts.T @ np.log(totals / totals.sum(axis=0))
        n_clusters = log_likelihood.shape[1]
        rank_to_class = log_likelihood.argmax(axis=1)
        # Reseed each empty class with its initial token so the network can still distinguish it.
        while (
            empty_classes := np.setdiff1d(np.arange(n_clusters), rank_to_class)
        ).size:
            rank_to_class[empty_classes] = empty_classes
    return rank_to_class.astype(np.int32)


def _sum_by_class(counts: np.ndarray, rank_to_class: np.ndarray) -> np.ndarray:
    return counts @ np.eye(rank_to_class.max() + 1, dtype=counts.dtype)[rank_to_class]


def _marked_pair_positions(is_marked: np.ndarray) -> np.ndarray:
    """Return the indices of tokens that are marked or directly follow a marked token."""
    return np.flatnonzero(is_marked | np.roll(is_marked, 1))


def _count_next_classes(pair_counts: DataFrame, id_to_class: np.ndarray) -> np.ndarray:
    """Count how often each token id is followed by each class."""
    next_class = long_array(id_to_class)[F.col("next")].alias("class")
    counts = (
        pair_counts.groupBy("previous", next_class).agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros((len(id_to_class), id_to_class.max() + 1))
    totals[counts["previous"].to_numpy(), counts["class"].to_numpy()] = counts[
        "n"
    ].to_numpy()
    return totals


def _rare_pair_gains(
    pair_counts: DataFrame, is_rare: np.ndarray, prior: np.ndarray
) -> DataFrame:
    def compute_gains(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            rare_pairs = batch.filter(
                is_rare[batch["previous"].to_numpy()]
                | is_rare[batch["next"].to_numpy()]
            )
            prev_ids, next_ids, n = (
                rare_pairs[name].to_numpy() for name in ("previous", "next", "n")
            )
            keys = prev_ids.astype(np.int64) * len(prior) + next_ids
            yield pa.record_batch(
                {"pair": keys, "gain": np.log10(1 + n / prior[next_ids])}
            )

    return pair_counts.mapInArrow(compute_gains, "pair bigint, gain double")


def _count_pairs(encoded: DataFrame, end_id: int) -> DataFrame:
    def count_per_batch(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            chunk_counts = []
            for packed in batches.iter_chunks(batch["subwords"], _CHUNK_BYTES):
                ids, _ = unpack(packed, end_id)
                pair_keys = np.column_stack([np.roll(ids, 1), ids]).view(
                    f"u{2 * ids.itemsize}"
                )
                chunk_counts.append(
                    pa.table(
                        list(np.unique(pair_keys, return_counts=True)), ["pair", "n"]
                    )
                )
            totals = (
                pa.concat_tables(chunk_counts)
                .group_by("pair", use_threads=False)
                .aggregate([("n", "sum")])
            )
            pairs = (
                totals["pair"]
                .to_numpy()
                .view(ids.dtype)
                .reshape(-1, 2)
                .T.astype(np.int32, order="C")
            )
            yield pa.record_batch(
                [*pairs, totals["n_sum"].to_numpy()], ["previous", "next", "n"]
            )

    partial_counts = encoded.select("subwords").mapInArrow(
        count_per_batch, "previous int, next int, n bigint"
    )
    return partial_counts.groupBy("previous", "next").agg(F.sum("n").alias("n"))
