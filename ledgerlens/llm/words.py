"""Vectorised text primitives shared by the document operators.

An Arrow text column is one contiguous UTF-8 buffer with offsets. The functions
here tokenise and hash that buffer as a whole with NumPy, so a task never holds
one Python object per word.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_WORDS_AT_ONCE = 1 << 15
_PIECE_BYTES = 4 << 20


class Words(NamedTuple):
    """Words of a text buffer in order: byte ranges, text number and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def text_buffer(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; null is an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts, lengths = [np.empty(0, np.uint8)], [np.zeros(1, np.int64)]
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if len(chunk) == 0:
            continue
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = chunk.buffers()[2]
        if data is not None:
            parts.append(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]])
        lengths.append(np.diff(offsets))
    return np.concatenate(parts), np.cumsum(np.concatenate(lengths))


def pieces(batches: Iterator[pa.RecordBatch], texts: Callable[[pa.RecordBatch], pa.Array], size: int = _PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of up to ``size`` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts(batch)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased, every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits, in place."""
    x ^= x >> _SHIFT
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> _SHIFT
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> _SHIFT
    return x


@functools.cache
def byte_values() -> np.ndarray:
    """One 64-bit value per byte, the alphabet of all hashes here."""
    return mix((np.arange(1, 257, dtype=np.uint64)) * _MULTIPLIER)


@functools.cache
def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _MULTIPLIER, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes, none crossing a text border.

    ``is_word`` has one boolean per byte value.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | border))
    end = np.flatnonzero(before & (~inside | border))
    if len(start) == 0:
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    text = np.searchsorted(offsets, start, "right") - 1
    hashes = np.empty(len(start), np.uint64)
    for a in range(0, len(start), _WORDS_AT_ONCE):
        first, length = start[a : a + _WORDS_AT_ONCE], (end[a : a + _WORDS_AT_ONCE] - start[a : a + _WORDS_AT_ONCE])
        begins = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(begins, length)
        size = 1 << max(6, int(length.max()) - 1).bit_length()
        terms = byte_values()[data[place + np.repeat(first, length)]] * _powers(size)[place]
        hashes[a : a + _WORDS_AT_ONCE] = np.add.reduceat(terms, begins)
    return Words(start, end, text, mix(hashes))


def word_table(separators: bytes) -> np.ndarray:
    """True for every byte value that is not a separator."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def windows(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` units from each position on; shorter by ``length - 1``.

    Hashes of doubled windows are built from hashes of halves, so the cost
    grows with the logarithm of the length.
    """
    if len(units) < length:
        return np.empty(0, np.uint64)
    hashes, size = units, 1
    while size * 2 <= length:
        hashes = hashes[:-size] * _MULTIPLIER + hashes[size:]
        hashes ^= hashes >> _SHIFT
        size *= 2
    if size < length:
        rest = length - size
        hashes = hashes[:-rest] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[rest:]
        hashes ^= hashes >> _SHIFT
    return hashes


def covered(is_start: np.ndarray, length: int) -> np.ndarray:
    """Positions inside any window of ``length`` units that begins at a flagged one."""
    begun = np.concatenate((np.zeros(length, np.int32), np.cumsum(is_start, dtype=np.int32)))
    return begun[length:] > begun[:-length]


def joined(data: np.ndarray, offsets: np.ndarray, words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text joined by one space: bytes and offsets."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    if len(start) == 0:
        return np.empty(0, np.uint8), np.zeros(len(offsets), np.int64)
    follows = np.concatenate(([False], text[1:] == text[:-1]))
    begin = start - follows  # a separator precedes each word but the first of a text
    change = np.zeros(len(data) + 1, np.int8)
    change[begin] += 1
    change[end] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8) > 0
    out = data.copy()
    out[begin[follows]] = 0x20
    kept_before = np.concatenate(([0], np.cumsum(taken)))
    return out[taken], kept_before[offsets]
