"""Splitting texts into words inside Arrow tasks, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 6 << 20


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``limit`` bytes of text; a single longer text stands alone.

    After the last one, memory that Arrow keeps for later goes back: a Python worker may wait long for its next task.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(piece, prepend=-1)) if len(piece) else []
        for start, end in zip(starts, [*starts[1:], len(piece)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def plain(texts: pa.Array) -> pa.Array:
    """A string array without nulls or an offset into a larger buffer."""
    return pa.concat_arrays([pc.fill_null(texts, "")])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space of every text, and where each text's words start.

    Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``; a null text has none.
    """
    lists = pc.ascii_split_whitespace(plain(texts))
    words, ends = lists.flatten(), lists.offsets.to_numpy()
    full = pc.not_equal(words, "")
    counts = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(full), counts[ends - ends[0]]


def count_characters(texts: pa.Array, characters: str) -> np.ndarray:
    """How many of these ASCII characters every text holds."""
    counted = np.zeros(256, bool)
    counted[list(characters.encode("ascii"))] = True
    texts = plain(texts)
    ends, data = (np.frombuffer(b, t) if b else np.zeros(0, t) for b, t in zip(texts.buffers()[1:], (np.int32, np.uint8)))
    ends = ends[:len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    return np.diff(np.concatenate([[0], np.cumsum(counted[data], dtype=np.int32)])[ends])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``split_words`` with each word's hash in place of the word."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    return hash_strings(coded.dictionary)[coded.indices.to_numpy()], offsets


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
