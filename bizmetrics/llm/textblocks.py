"""Vectorised access to the bytes and words of many texts at once.

The jobs of this package run numpy over the texts of an Arrow batch. A block is
a run of whole documents laid end to end in one byte array, so one numpy call
serves many short documents; a long document is a block of its own. Words are
maximal runs of bytes other than space and the five control characters from
tab to carriage return, which never occur inside a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLAB_BYTES = 1 << 16

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but letters; all bytes of other characters belong to words.
NO_LETTER = np.array([code < 0x80 and not chr(code).isalpha() for code in range(256)])
#: The same, with digits as parts of words.
NO_LETTER_OR_DIGIT = np.array([code < 0x80 and not chr(code).isalnum() for code in range(256)])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_U64 = (1 << 64) - 1


class Block(NamedTuple):
    first: int            # row of the batch that holds the block's first document
    data: np.ndarray      # uint8, the documents' bytes end to end
    offsets: np.ndarray   # int64, one more than documents


class Words(NamedTuple):
    doc: np.ndarray       # the word's document within the block
    start: np.ndarray     # first byte
    end: np.ndarray       # byte after the last
    key: np.ndarray       # uint64 hash of the word


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place (splitmix64 finaliser) and return them."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def salts(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


def _byte_codes(lower: bool) -> np.ndarray:
    code = salts(256, 77)
    if lower:
        code[65:91] = code[97:123]
    return code


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLAB_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    raw = pc.fill_null(texts, "").cast(pa.large_binary())
    _, where, data = raw.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(raw):
        hi = int(np.searchsorted(offsets, offsets[lo] + block_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), len(raw))
        yield Block(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def split_words(block: Block, lower: bool = False, between: np.ndarray = IS_SPACE) -> Words:
    """The words of a block in order, with a hash of each (A-Z as a-z if lower).

    `between` tells for each byte value whether it separates words.
    """
    data, offsets = block.data, block.offsets
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    tails = offsets[1:][offsets[1:] > 0] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(doc, start, end, span_keys(data, start, end, lower))


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of the bytes in each span; spans are in order and do not overlap.

    Polynomial hashes from prefix sums, slab by slab so that the arrays stay in cache.
    """
    key = np.empty(len(start), dtype=np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLAB_BYTES, side="right")))
        a, b = start[i], end[j - 1]
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(_CODES[lower][data[a:b]] * _power_table(_BASE, b - a)[:b - a], out=sums[1:])
        key[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * _power_table(inverse, b - a)[start[i:j] - a]
        i = j
    return mix(key)


def counts_by_doc(doc: np.ndarray, n_docs: int) -> np.ndarray:
    return np.bincount(doc, minlength=n_docs)


def as_signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return np.ascontiguousarray(x).view(np.int64)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(values))
