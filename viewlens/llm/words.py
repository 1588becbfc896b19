"""Word and shingle hashes of whole texts, computed on Arrow string arrays with numpy.

A text is read as UTF-8 bytes. Every delimiter is an ASCII byte, so no character is ever
cut. A word's hash depends on its bytes alone, whatever text it stands in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1_000_000
#: Words that begin within this many bytes are hashed at once.
HASHED_BYTES = 500_000
#: A text's place in its slice takes 12 of the 64 bits of a shingle's sort key.
SLICE_TEXTS = 4096
SET_BITS = np.uint64(52)
SET_MASK = np.uint64((1 << 52) - 1)

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = bytes([32, 9, 10, 11, 12, 13])
#: Every ASCII character that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240101)).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers_to(base: int, n: int) -> np.ndarray:
    return _powers(base, max(2 * HASHED_BYTES, 1 << n.bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts (and the last one ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[first[0] : first[-1]], first - first[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches' rows in runs of about SLICE_BYTES of text; a longer text stands alone."""
    for batch in batches:
        size = np.zeros(batch.num_rows + 1, dtype=np.int64)
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        np.cumsum(lengths.to_numpy(zero_copy_only=False), out=size[1:])
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(size, size[at] + SLICE_BYTES, side="right")) - 1
            to = min(max(at + 1, to), at + SLICE_TEXTS)
            yield batch.slice(at, to - at)
            at = to
    # Python workers are used again, and would hold on to what this task no longer needs.
    pa.default_memory_pool().release_unused()


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end]."""
    if len(data) <= HASHED_BYTES:
        return _hash_spans(data, start, end)
    out = np.zeros(len(start), dtype=np.uint64)
    stretch = start // HASHED_BYTES
    order = np.argsort(stretch, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(stretch[order])) + 1):
        if len(own):
            low, high = start[own].min(), end[own].max()
            out[own] = _hash_spans(data[low:high], start[own] - low, end[own] - low)
    return out


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return hash_runs(_BYTE_CODES[data], start, end)


def hash_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each values[start:end], whose order counts."""
    running = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_to(_STEP, len(values)), out=running[1:])
    # An odd factor can be undone modulo 2**64, which makes the sum independent of its place.
    codes = (running[end] - running[start]) * _powers_to(pow(_STEP, -1, 2**64), len(values) + 1)[start]
    return mix(codes + (end - start).astype(np.uint64))


#: What each byte reads as: A-Z as a-z, all others as they are.
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


@dataclass
class Words:
    """The words of several texts, one after the other.

    Word i covers data[start[i]:end[i]] and has hash[i]; text t has the words
    first[t]:first[t + 1].
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, delimiters: bytes = WHITE_SPACE, reads: np.ndarray = LOWER) -> Words:
    """Words between delimiters, each byte read by the table `reads`. A null text has no words."""
    data, text_first = text_bytes(texts)
    data = reads[data]
    is_delimiter = np.zeros(256, dtype=bool)
    is_delimiter[list(delimiters)] = True
    inside = ~is_delimiter[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = text_first[:-1][text_first[:-1] < len(data)]
    begins[bounds] = inside[bounds]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    bounds = text_first[1:][text_first[1:] > 0] - 1
    ends[bounds] = inside[bounds]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, hash_spans(data, start, end), np.searchsorted(start, text_first))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of n words; a text with fewer words has its whole sequence as one."""
    count = np.diff(words.first)
    text = words.text_of
    code = np.zeros(len(words.hash), dtype=np.uint64)
    left = words.first[1:][text] - np.arange(len(text))
    for k in range(n):
        here = np.zeros_like(code)
        here[: max(len(code) - k, 0)] = words.hash[k:]
        code = code * np.uint64(_STEP) + np.where(left > k, here, np.uint64(k + 1))
    keep = left >= n
    keep[words.first[:-1][(count > 0) & (count < n)]] = True
    return text[keep], mix(code[keep])


def shingle_sets(texts: pa.Array, n: int, delimiters: bytes = WHITE_SPACE) -> np.ndarray:
    """Each text's distinct shingles as sorted keys: the text's place above 52 bits of hash."""
    text, code = shingles(split_words(texts, delimiters), n)
    keys = np.sort((text.astype(np.uint64) << SET_BITS) | (code >> np.uint64(12)))
    return keys[np.diff(keys, prepend=~keys[:1]) != 0] if len(keys) else keys
