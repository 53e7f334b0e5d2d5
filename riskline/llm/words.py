"""Word and word-sequence hashes of whole texts, computed a batch at a time with NumPy.

The texts of an Arrow batch lie in one byte buffer, so words are found and
hashed for all of them at once; no Python object is made for a word.  Hashes
have 64 bits and depend only on the (ASCII-lower-cased) bytes of the word.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that are hashed at once, and bytes of text that callers get at once.
BLOCK = 1 << 18
SLICE = 4 << 20

_rng = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15 | 3
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))

#: Bytes that belong to words: all but ASCII white space, or only letters, digits and non-ASCII.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE`` bytes of text; a longer text stands alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + SLICE, "right")))
        yield batch.slice(start, end - start)
        start = end


def find_words(texts: pa.Array, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first, hashes, data, begin, end)``: text i has the words ``hashes[first[i]:first[i + 1]]``; null has none.

    Word k is ``data[begin[k]:end[k]]``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, buffer = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer or b"", np.uint8)[places[0]:places[-1]]
    places = places - places[0]
    inside = word_byte[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = places[:-1][places[:-1] < places[1:]]  # where a text begins, so does a word
    begins[edge] = inside[edge]
    ends[edge[1:] - 1] = inside[edge[1:] - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        to = int(np.searchsorted(end, begin[at] + BLOCK, "right"))
        if to <= at:  # a word longer than a block
            word = data[begin[at]:end[at]].tobytes().lower()
            hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        low, high = begin[at], end[to - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * _POWER[:high - low], out=sums[1:])
        hashes[at:to] = (sums[end[at:to] - low] - sums[begin[at:to] - low]) * _INVERSE[begin[at:to] - low]
        at = to
    return np.searchsorted(begin, places), mix(hashes), data, begin, end


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that begin at each word, over the whole array."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += hashes[k:k + n] * _PLACE[k]
    return mix(total)


def shingle_sets(texts: pa.Array, word_byte: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``width``-word shingles of each text.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    first, hashes, *_ = find_words(texts, word_byte)
    shingles = sequence_hashes(hashes, width)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= width:
            yield np.unique(shingles[low:high - width + 1])
        else:
            yield sequence_hashes(hashes[low:high], high - low) if high > low else shingles[:0]
