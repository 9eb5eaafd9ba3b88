"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from basketflow.llm.storage import release_memory

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice take about ``SLICE_BYTES``, or one longer text.

    Workers live on after their task, so unused memory is given back after each slice.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        edges = np.flatnonzero(np.diff(block)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)
                release_memory()


def split_words(
    texts: pa.Array, split: Callable[[pa.Array], pa.Array] = pc.ascii_split_whitespace
) -> tuple[pa.Array, np.ndarray]:
    """The words between white space (ASCII only, unless ``split`` knows more), in order, and how many each text has."""
    texts = pc.fill_null(texts, "")
    lists = split(texts)
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    counts = np.bincount(owner[full.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return words.filter(full), counts


def word_hashes(words: pa.Array, normalise: Callable[[str], str] | None = None) -> np.ndarray:
    """A 64-bit hash of each word; ``normalise`` is applied once to each different word."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if normalise:
        distinct = [normalise(w) for w in distinct]
    hashed = pd.util.hash_array(np.array([*distinct, ""], dtype=object)[:-1], categorize=False)
    if normalise:
        hashed[[not w for w in distinct]] = 0
    return hashed[coded.indices.to_numpy(zero_copy_only=False)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for j in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + n]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct shingles of ``width`` words, A-Z lower-cased.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words, or null, has none.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    ends = np.cumsum(counts)
    return [
        np.unique(windows(hashes[end - n : end], min(width, n))) if n else np.empty(0, np.uint64)
        for n, end in zip(counts.tolist(), ends.tolist())
    ]
