"""Word hashes of texts, and hashes of the word runs in them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = np.uint64(0x9E3779B97F4A7C15)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word between white space, and where each text's begin (one more than texts); none for null."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = pc.list_flatten(lists).dictionary_encode()
    distinct = words.dictionary
    sizes = np.diff(np.frombuffer(distinct.buffers()[1], np.int32, len(distinct) + 1)) if len(distinct) else np.empty(0, np.int64)
    letters = np.frombuffer(distinct.buffers()[2] or b"", np.uint8, int(sizes.sum())).astype(np.uint64)
    before = np.cumsum(sizes) - sizes
    place = (np.arange(len(letters)) - np.repeat(before, sizes)).astype(np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mixed(letters + (place + np.uint64(1)) * STEP)))
    hashes = mixed(sums[before + sizes] - sums[before] + sizes.astype(np.uint64))
    at = words.indices.to_numpy()
    real = (sizes > 0)[at]  # white space at the ends of a text gives empty words
    return hashes[at[real]], np.append(0, np.cumsum(real))[np.cumsum(np.append(0, pc.list_value_length(lists)))]


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` (uint64) with every bit depending on all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each place on; as many as there are whole runs."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * STEP + words[j:j + n]
    return mixed(total)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column as uint64, and where each row's begin (one more than rows)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    bounds = np.asarray(column.offsets, np.int64)
    return np.asarray(column.values)[bounds[0]:bounds[-1]].view(np.uint64), bounds - bounds[0]


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct runs of ``size`` words, rising; a row with fewer words has them all as one run."""
    runs, parts, ends = run_hashes(words, size), [], [0]
    for a, b in zip(bounds, bounds[1:], strict=False):
        own = np.unique(runs[a:b - size + 1]) if b - a >= size else run_hashes(words[a:b], b - a)[:int(b > a)]
        parts.append(own)
        ends.append(ends[-1] + len(own))
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.array(ends)
