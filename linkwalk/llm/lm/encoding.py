"""Tokenize each document once into the representation shared by training and both scorers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches
from linkwalk.llm.columns import with_struct_fields
from linkwalk.llm.lm.subwords import SubwordVocabulary, pack
from linkwalk.llm.lm.unigram import WordCounts
from linkwalk.runtime.lineage import materialize
from linkwalk.runtime.session import scoped_settings

_ENCODED_SCHEMA = "subwords binary, n_words bigint, common_log_counts double, rare_words array<string>"
_BATCH_BYTES = 12 << 20


def encode_corpus(
    docs: DataFrame,
    vocabulary: SubwordVocabulary,
    counts: WordCounts,
    n_common: int = 1 << 19,
) -> DataFrame:
    """Return a materialized copy of the documents with ``text`` replaced by its encoding.

    Adds a unique ``row_key``, ``subwords`` (packed token ids), ``n_words``, ``common_log_counts`` (summed
    over the common words) and ``rare_words`` (all other words). Null or empty text has no words.

    Args:
        n_common: Maximum number of most frequent words to broadcast. The rest are later joined to
            the word count table, which can be arbitrarily large, so this does not affect scores.
    """
    common_counts = counts.most_common(n_common)
    log_counts = np.log10(common_counts["n"].to_numpy() + 1)
    words = common_counts["word"].combine_chunks()
    encoder = _Encoder(
        SubwordVocabulary(vocabulary.rank_file),
        words,
        vocabulary.cut(words),
        log_counts,
    )
    encoder_bc = batches.broadcast_model(docs.sparkSession, encoder)
    fields = batches.map_texts(
        lambda texts: encoder_bc.value.encode(texts),
        _ENCODED_SCHEMA,
        chunk_bytes=2 * _BATCH_BYTES,
    )
    encoded_df = (
        with_struct_fields(docs, fields)
        .drop("text")
        .withColumn("row_key", F.monotonically_increasing_id())
    )
    # Encoding uses many times the memory of its input, so use smaller Arrow batches than Spark's default.
    # Reuse this session: a new one would start its own Python workers alongside the idle ones.
    with scoped_settings(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    ):
        materialized_df = materialize(encoded_df)
    encoder_bc.destroy()
    return materialized_df


@dataclass(frozen=True)
class _Encoder:
    """Encodes text using precomputed subwords for common words, tokenizing other words once per chunk."""

    vocabulary: SubwordVocabulary
    common: pa.Array
    common_pieces: tuple[np.ndarray, np.ndarray]
    log_counts: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        word_chunks = [
            batches.split_words(chunk) for chunk in batches.iter_chunks(texts)
        ]
        all_words = pa.chunked_array(
            [self.common, *(words.values for words in word_chunks)]
        )
        dict_encoded = all_words.dictionary_encode().combine_chunks()
        n_common = len(self.common)
        rare_pieces = self.vocabulary.cut(dict_encoded.dictionary[n_common:])
        ids, lengths = (
            np.concatenate(pair)
            for pair in zip(self.common_pieces, rare_pieces, strict=True)
        )
        offsets = batches.counts_to_offsets(lengths)
        log_counts = np.append(self.log_counts, 0)

        records = []
        remaining_word_ids = dict_encoded.indices.to_numpy()[n_common:]
        for words in word_chunks:
            word_ids, remaining_word_ids = np.split(
                remaining_word_ids, [len(words.values)]
            )
            n_texts = len(words.counts)
            n_subwords = lengths.take(word_ids)
            is_rare = word_ids >= n_common
            subword_ids = ids.take(
                batches.concat_ranges(offsets.take(word_ids), n_subwords)
            )
            common_log_counts = np.bincount(
                words.owners, log_counts.take(word_ids, mode="clip"), n_texts
            )
            rare_words = words.values.filter(is_rare)
            records.append(
                batches.record(
                    subwords=pack(
                        subword_ids,
                        batches.counts_to_offsets(n_subwords)[words.offsets],
                    ),
                    n_words=words.counts.astype(np.int64),
                    common_log_counts=common_log_counts.astype(np.float64),
                    rare_words=batches.lists_by_group(
                        words.owners[is_rare], rare_words, n_texts
                    ),
                )
            )
        return pa.concat_arrays(records)
