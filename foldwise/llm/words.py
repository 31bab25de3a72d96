"""Words and word shingles of whole texts as 64-bit hashes, a few megabytes of text at a time.

Everything works on the UTF-8 bytes of an Arrow column with numpy, so a task needs no Python
object per word. Only A-Z is lower-cased, which leaves byte positions unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: Bytes of words that end at white space.
NOT_SPACE = _byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    steps = np.full(size, _BASE, dtype=np.uint64)
    steps[0] = 1
    back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    back[0] = 1
    return np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


@dataclass
class Words:
    """Words of some texts: text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # byte where a word starts, counted in its text
    end: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row slices of about `size` bytes of text."""
    lengths = np.asarray(pc.binary_length(batch.column(column).fill_null("")), dtype=np.int64)
    group = np.cumsum(lengths) // size if len(lengths) else lengths
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def split_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC) -> Words:
    """Hash every word of every text; null texts have no words."""
    texts = pa.array(texts.fill_null("")).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(offsets) else 0
    empty = np.zeros(0, dtype=np.int64)
    if not size:
        return Words(empty.astype(np.uint64), np.zeros(len(texts) + 1, dtype=np.int64), empty, empty)
    data = _LOWER[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    powers, back = _powers(max(SLICE_BYTES * 2, 1 << (size - 1).bit_length()))
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:size], out=total[1:])
    hashes = mix((total[end] - total[start]) * back[start])
    first = np.searchsorted(start, offsets)
    in_text = np.repeat(offsets[:-1], np.diff(first))
    return Words(hashes, first, start - in_text, end - in_text)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words and where each text's runs begin.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    used = np.repeat(np.minimum(counts, width), runs)
    value = used.astype(np.uint64)
    for j in range(width):
        more = j < used
        value = np.where(more, value * _STEP + words.hashes[np.where(more, at + j, at)], value)
    return mix(value), first
