"""Tokenize words with a public byte-pair encoding (BPE) vocabulary and pack token ids into binary values."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from linkwalk.llm import batches

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# BPE merges apply only within a match of this pattern; each word keeps its leading space.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


@dataclass(frozen=True)
class SubwordVocabulary:
    """A byte-level BPE vocabulary with an extra end-of-sequence (EOS) id, ``end``, that terminates each text."""

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> SubwordVocabulary:
        """Load a ``.tiktoken`` rank file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a rank file, or set TOKENIZER_DIR to the folder with {DEFAULT_RANKS_FILE}"
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
            ).read_bytes()
        )

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @property
    def end(self) -> int:
        return self.encoding.n_vocab

    @cached_property
    def _starts_word(self) -> np.ndarray:
        word_start_tokens = [
            token
            for token in self.encoding.token_byte_values()
            if token.startswith(b" ")
        ]
        return np.isin(
            np.arange(self.end),
            list(map(self.encoding.encode_single_token, word_start_tokens)),
        )

    def cut(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per word. Words must not contain ASCII spaces."""
        id_chunks = [np.empty(0, id_dtype(self.end))]
        for chunk in batches.iter_chunks(words):
            text = (
                " "
                + pc.binary_join(pa.ListArray.from_arrays([0, len(chunk)], chunk), " ")[
                    0
                ].as_py()
            )
            id_chunks.append(
                self.encoding.encode_to_numpy(text, disallowed_special=()).astype(
                    id_chunks[0].dtype
                )
            )
        ids = np.concatenate(id_chunks)
        return ids, np.diff(
            np.flatnonzero(self._starts_word[ids]), append=len(ids)
        ).astype(np.int32)


def id_dtype(max_id: int) -> np.dtype:
    """Return the smaller of uint16 and uint32 that can hold ids up to ``max_id``."""
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def pack(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of ids, delimited by ``offsets``, into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, with ``eos_id`` appended to each text, and the token count per text."""
    data, offsets = batches.raw_bytes(packed)
    offsets = offsets // id_dtype(eos_id).itemsize
    return (
        np.insert(data.view(id_dtype(eos_id)), offsets[1:], eos_id),
        np.diff(offsets) + 1,
    )
