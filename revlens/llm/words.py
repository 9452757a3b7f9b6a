"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return). ``Words`` finds the words of a whole Arrow column in its character
buffer and gives each a 64-bit hash, without creating a Python string per word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_IS_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_LONG_WORD = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= _K2
    x ^= x >> np.uint64(29)
    x *= _K1
    x ^= x >> np.uint64(32)
    return x


def text_buffer(column: pa.Array, lower: bool = False) -> tuple[bytes, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins and ends.

    A null text counts as empty. ``lower`` turns A-Z into a-z and nothing else.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    chars = column.buffers()[2]
    data = chars[int(offsets[0]) : int(offsets[-1])].to_pybytes() if chars is not None and len(column) else b""
    return (data.lower() if lower else data), offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


class Words:
    """The words of a column of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i
    are those from ``first[i]`` up to ``first[i + 1]``. ``inside`` tells for each byte
    value whether it is part of a word.
    """

    def __init__(self, column: pa.Array, lower: bool = False, inside: np.ndarray = _IS_WORD):
        self.data, self.offsets = text_buffer(column, lower)
        raw = np.frombuffer(self.data, np.uint8)
        inside = np.append(inside[raw], False)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cut = self.offsets[(self.offsets > 0) & (self.offsets < len(raw))]
        begins[cut] |= inside[cut]
        ends[cut - 1] |= inside[cut - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, the same for equal words in any batch."""
        return hash_spans(self.data, self.starts, self.ends)

    def trim(self) -> None:
        """Leave out ASCII signs around each word; a word of signs alone becomes empty."""
        inner = np.flatnonzero(~_IS_SIGN[np.frombuffer(self.data, np.uint8)])
        if not len(inner):
            self.ends = self.starts
            return
        begin = inner[np.minimum(np.searchsorted(inner, self.starts), len(inner) - 1)]
        end = inner[np.maximum(np.searchsorted(inner, self.ends) - 1, 0)] + 1
        full = (begin >= self.starts) & (begin < end) & (end <= self.ends)
        self.starts = np.where(full, begin, self.starts)
        self.ends = np.where(full, end, self.starts)

    def characters(self) -> np.ndarray:
        """Characters before each byte position of ``data``."""
        out = np.zeros(len(self.data) + 1, np.int32 if len(self.data) < 2**31 else np.int64)
        np.cumsum((np.frombuffer(self.data, np.uint8) & 0xC0) != 0x80, dtype=out.dtype, out=out[1:])
        return out

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].decode("utf-8", "replace")


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, read eight bytes at a time."""
    lanes = np.ndarray((len(data) + 1,), np.dtype("<u8"), data + bytes(16), strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) * _K1 + _K2)
    long = np.flatnonzero(left > _LONG_WORD)
    for i in long:
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    at, rows = starts, None
    if len(long):
        rows = np.flatnonzero(left <= _LONG_WORD)
        at, left = starts[rows], left[rows]
    while len(at):
        lane = lanes[at] & _LANE_MASK[np.minimum(left, 8)]
        if rows is None:
            out = mix(out ^ lane)
        else:
            out[rows] = mix(out[rows] ^ lane)
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def word_hash(word: str) -> int:
    """The hash ``Words.hashes`` gives to this word."""
    raw = word.encode("utf-8")
    return int(hash_spans(raw, np.array([0]), np.array([len(raw)]))[0])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, and where each text's runs begin.

    A text with fewer words, but at least one, has a single run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    out = np.zeros(len(at), dtype=np.uint64)
    size = np.repeat(np.minimum(counts, width), runs)
    for k in range(width):
        inside = size > k
        if inside.all():
            out = mix(out * _K1 + hashes[at + k])
        else:
            where = np.flatnonzero(inside)
            out[where] = mix(out[where] * _K1 + hashes[at[where] + k])
    return out, begin
