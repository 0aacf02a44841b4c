"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into phrases: the longest match in a language's reference text, plus the
first mismatching byte. The phrase count times the logarithm of the reference length estimates the
text's cross-entropy under that language. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches, training
from linkwalk.llm.columns import sanitized_text, with_struct_fields
from linkwalk.llm.training import SampleLimit
from linkwalk.runtime.lineage import discard
from linkwalk.runtime.session import create_local_dataframe

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
# Segment size for vectorised parsing. It does not affect the phrase counts.
_SEGMENT_BYTES = 256
_PADDING = 0
# Per-task cache budget for dense transition tables. Uncached tables are rebuilt for each chunk.
_TABLE_MEMORY_BYTES = 256 << 20


@dataclass(frozen=True)
class SuffixAutomaton:
    """Edge list of an automaton accepting exactly the substrings of a reference text. State 0 is the root."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    specimen_bytes: int

    @classmethod
    def build(cls, reference_text: bytes) -> SuffixAutomaton:
        """Build the automaton in linear time using the online algorithm of Blumer et al. (1985)."""
        edges: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for byte in reference_text:
            state, last = last, len(edges)
            edges.append({})
            max_length.append(max_length[state] + 1)
            suffix_link.append(0)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            next_state = suffix_link[last] = edges[state][byte]
            if max_length[next_state] > max_length[state] + 1:
                clone = len(edges)
                edges.append(edges[next_state].copy())
                max_length.append(max_length[state] + 1)
                suffix_link.append(suffix_link[next_state])
                suffix_link[next_state] = suffix_link[last] = clone
                while state >= 0 and edges[state].get(byte) == next_state:
                    edges[state][byte] = clone
                    state = suffix_link[state]
        sources = batches.counts_to_group_ids(
            np.array([len(out) for out in edges])
        ).astype(np.int32)
        symbols = np.array([byte for out in edges for byte in out], np.int16)
        targets = np.array(
            [target for out in edges for target in out.values()], np.int32
        )
        return cls(sources, symbols, targets, len(reference_text))

    def count_phrases(
        self,
        segments: np.ndarray,
        text_ids: np.ndarray,
        transitions: tuple[np.ndarray, np.ndarray] | None,
    ) -> np.ndarray:
        """Count the phrases that start in each segment, as if each text were parsed sequentially.

        Parses from different offsets synchronise quickly, so each segment's start state is predicted from
        the second half of the previous segment. Mispredicted segments are then reparsed in order.
        """
        table, byte_to_column = transitions or self.transitions()

        def parse_batch(
            rows: np.ndarray, states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros(len(states), np.int32)
            for row in rows:
                phrase_counts += (states == 0) & (row != _PADDING)
                states = table.take(states + byte_to_column.take(row))
            return phrase_counts, states

        def parse_segment(segment: np.ndarray, state: int) -> tuple[int, int]:
            n_phrases, table_view = 0, memoryview(table)
            for symbol in byte_to_column[segment[segment != _PADDING]].tolist():
                n_phrases += not state
                state = table_view[state + symbol]
            return n_phrases, state

        is_continuation = np.diff(text_ids, prepend=-1) == 0
        _, predicted_states = parse_batch(
            segments[len(segments) // 2 :], np.zeros(len(text_ids), np.int32)
        )
        start_states = np.roll(predicted_states, 1) * is_continuation
        phrase_counts, end_states = parse_batch(segments, start_states)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                i < len(text_ids)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                phrase_counts[i], end_states[i] = parse_segment(
                    segments[:, i], int(start_states[i])
                )
                i += 1
        return phrase_counts

    def transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a flattened transition table with one row per state, and a byte-to-column lookup.

        Each state is represented by its row offset. Missing edges lead back to the root.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[alphabet] = 1 + np.arange(len(alphabet))
        width = len(alphabet) + 1
        table = np.zeros((self.targets.max(initial=0) + 1) * width, np.int32)
        table[self.sources * width + byte_to_column[self.symbols]] = (
            self.targets * width
        )
        return table, byte_to_column


@dataclass(frozen=True)
class LanguageModel:
    """A suffix automaton for each language, in alphabetical order."""

    automata: dict[str, SuffixAutomaton]

    @cached_property
    def _tables(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        tables = {}
        for lang, automaton in self.automata.items():
            if sum(table.nbytes for table, _ in tables.values()) < _TABLE_MEMORY_BYTES:
                tables[lang] = automaton.transitions()
        return tables

    def phrases(
        self, texts: pa.Array, segment_bytes: int = _SEGMENT_BYTES
    ) -> np.ndarray:
        """Return phrase counts with one row per text and one column per language."""
        segments, text_ids = _split_into_segments(*normalise(texts), segment_bytes)
        parsers = [
            (automaton, self._tables.get(lang))
            for lang, automaton in self.automata.items()
        ]
        counts_by_lang = (
            automaton.count_phrases(segments, text_ids, table)
            for automaton, table in parsers
        )
        return np.column_stack(
            [np.bincount(text_ids, counts, len(texts)) for counts in counts_by_lang]
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language ``lang_pred`` and its confidence ``score`` for each text."""
        langs = np.array([*self.automata, UNDETERMINED], object)
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if self.automata:
            bits = self.phrases(texts) * [
                _phrase_bits(automaton) for automaton in self.automata.values()
            ]
            min_bits = bits.min(axis=1, keepdims=True)
            # Noise in a phrase count grows with its square root, so scale the margin accordingly.
            odds = np.exp2((min_bits - bits) / np.sqrt(1 + min_bits))
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            best_idx = np.where(has_letter, bits.argmin(axis=1), -1)
            score = has_letter / odds.sum(axis=1)
        return batches.record(
            lang_pred=pa.array(langs[best_idx], pa.string()), score=score
        )


def train_languages(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(128, 192 << 10),
    max_languages: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Build a suffix automaton for each ``lang`` value, in parallel tasks.

    Each language's reference text is a sample of its texts, without truncation. Rows with a null
    language or no letters are ignored, and texts are deduplicated. Texts are counted per language
    and then sampled by a hash threshold, which avoids sorting all of a language's texts.

    Args:
        limit: Maximum sample size per language. If the sample exceeds the byte limit, the longest
            texts are dropped, but at least one is kept.
        max_languages: Raise an error above this number of languages, to bound the model size.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    docs_with_letters = labelled.where(sanitized_text().rlike(_LETTER))
    text_index = training.build_text_index(
        docs_with_letters, seed, F.col("lang").cast("string")
    )
    texts = training.deduplicate_texts(text_index, by=["lang"])
    counts = texts.groupBy("lang").count().take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    thresholds = [
        (lang, training.sampling_hash_threshold(limit.rows, n_texts))
        for lang, n_texts in counts
    ]
    thresholds_df = F.broadcast(
        create_local_dataframe(docs.sparkSession, thresholds, "lang string, bound long")
    )
    candidates = (
        texts.join(thresholds_df, "lang")
        .where(F.col("draw") <= F.col("bound"))
        .toArrow()
    )
    discard(text_index)
    reference_col = F.array_join(F.sort_array(F.collect_list("text")), " ").alias(
        "text"
    )
    references = (
        training.fetch_texts(labelled, _sample_per_language(candidates, limit))
        .groupBy("lang")
        .agg(reference_col)
    )

    def build_automaton(texts: pa.Array) -> pa.Array:
        automaton = SuffixAutomaton.build(normalise(texts)[0].tobytes())
        return batches.record(
            **{name: pa.array([value]) for name, value in vars(automaton).items()}
        )

    schema = "sources array<int>, symbols array<smallint>, targets array<int>, specimen_bytes bigint"
    repartitioned = references.repartition(max(1, len(counts)))
    automata = repartitioned.select(
        "lang",
        batches.map_texts(build_automaton, schema, chunk_bytes=0).alias("automaton"),
    )
    rows = automata.toArrow().sort_by("lang")
    return LanguageModel(
        {
            lang: SuffixAutomaton(
                *(fields[i].values.to_numpy() for i in range(3)), fields[3].as_py()
            )
            for lang, fields in zip(
                rows["lang"].to_pylist(), rows["automaton"], strict=True
            )
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` for each full text, and a ``score`` up to 1 that grows with the prediction margin.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties resolve to the alphabetically first language. No shuffle is needed. Each text is
    loaded fully in one task, using about 10 bytes of memory per input byte.
    """
    model_bc = batches.broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    predictions = batches.map_texts(
        lambda texts: model_bc.value.identify(texts), schema, chunk_bytes=8 << 20
    )
    return with_struct_fields(docs, predictions)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of non-letter ASCII to a space. Return bytes and offsets."""
    data, offsets = batches.raw_bytes(pc.utf8_lower(texts))
    data = _LETTERS_ONLY[data]
    after_space = np.concatenate([[False], data == _SPACE])
    is_space = after_space[1:].copy()
    after_space[offsets] = False
    is_repeated_space = is_space & after_space[:-1]
    return data[~is_repeated_space], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


def _sample_per_language(candidates: pa.Table, limit: SampleLimit) -> pa.Table:
    """Sample each language's lowest-hash texts, keeping the shortest that fit the limit (at least one)."""
    sampled = (
        candidates.to_pandas().sort_values("draw").groupby("lang").head(limit.rows)
    )
    sampled = sampled.astype({"size": "int64"}).sort_values(["size", "draw"])
    sizes = sampled.groupby("lang")["size"]
    return candidates.take(
        sampled.index[
            (sizes.cumsum() <= limit.bytes) | (sizes.cumcount() == 0)
        ].to_numpy()
    )


def _phrase_bits(automaton: SuffixAutomaton) -> float:
    """Return the bits needed to encode a phrase: its offset in the reference text plus its final byte."""
    return math.log2(automaton.specimen_bytes + 1) + 8


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded segments, one per column. Also return each column's text index."""
    lengths = np.diff(offsets)
    segment_counts = -(-lengths // size)
    run_lengths = np.column_stack([lengths, segment_counts * size - lengths]).ravel()
    padded = np.full(segment_counts.sum() * size, _PADDING, np.uint8)
    padded[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = data
    return np.ascontiguousarray(
        padded.reshape(-1, size).T
    ), batches.counts_to_group_ids(segment_counts)
