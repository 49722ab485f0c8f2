"""Words of whole texts as numpy arrays, without a Python object per word.

A word is a maximal run of ASCII digits, ASCII letters (lower-cased) and
non-ASCII characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from budgetmart.llm.batches import PAD, text_bytes

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[65:91] = _IS_WORD[128:] = True
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _M1
    x ^= x >> np.uint64(29)
    x *= _M2
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """All words of a batch of texts: folded bytes, byte spans, hashes, and each text's range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n + 1 offsets into the words
    hash: np.ndarray


def split_words(column: pa.Array) -> Words:
    raw, offsets = text_bytes(column)
    data = _FOLD[raw]
    size = len(data) - PAD
    inside = np.zeros(size + 1, bool)
    inside[:size] = _IS_WORD[data[:size]]
    opens = np.zeros(size + 1, bool)
    opens[offsets] = True  # a text's first byte never continues the text before it
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | opens[1:]
    start = np.flatnonzero(begins)
    stops = np.zeros(size + 1, bool)
    stops[1:] = inside[:-1] & (~inside[1:] | opens[1:])
    end = np.flatnonzero(stops)
    return Words(data, start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span of ``data`` (which has ``PAD`` bytes behind its last span)."""
    lanes = np.ndarray((len(data) - PAD + 1,), dtype="<u8", buffer=data, strides=(1,))
    left = end - start
    out = left.astype(np.uint64)
    todo, at = np.arange(len(start)), start
    while len(todo):
        value = lanes[at]
        short = np.clip(8 - left, 0, 8).astype(np.uint64) * np.uint64(8)
        value = np.where(short > 0, (value << short) >> short, value)
        out[todo] = mix(out[todo] ^ value)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = (out ^ words[k:k + count]) * _M1
        out ^= out >> np.uint64(31)
    return out
