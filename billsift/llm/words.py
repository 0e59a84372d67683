"""Words of whole Arrow text columns as numpy arrays: boundaries, 64-bit hashes and word n-grams.

A column is worked on in slices of a few megabytes, so memory does not depend on the batch size;
only a single text longer than a slice takes more. Hashes ignore the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: For work that takes a hundred bytes and more for each byte of text.
SMALL_SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20240401)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
EXACT_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
CASELESS_BYTES = EXACT_BYTES.copy()
CASELESS_BYTES[65:91] = CASELESS_BYTES[97:123]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """True for each byte value in one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes between words: blanks and control white space.
BLANKS = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[:1] = 1
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(int(base), done, 1 << 64))
        done += step
    return out


_tables: dict[str, np.ndarray] = {"up": _powers(_FACTOR, 1), "down": _powers(_INVERSE, 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = _powers(_FACTOR, size), _powers(_INVERSE, size)
        if n > 2 * SLICE_BYTES:
            return tables
        _tables["up"], _tables["down"] = tables
    return _tables["up"], _tables["down"]


def _prefix_sums(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = values[data]
    terms *= up[: len(data)]
    np.cumsum(terms, out=sums[1:])
    return sums, down


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range of ``data``, equal for equal bytes but for the case of A-Z."""
    sums, down = _prefix_sums(data, CASELESS_BYTES)
    return mixed((sums[ends] - sums[starts]) * down[starts])


def window_hashes(data: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, the 64-bit hash of the window of so many bytes at each position; case counts."""
    sums, down = _prefix_sums(data, EXACT_BYTES)
    out = []
    for width in widths:
        size = max(0, len(data) - width + 1)
        hashes = sums[width:] - sums[:size] if size else np.zeros(0, np.uint64)
        hashes *= down[:size]
        out.append(mixed(hashes))
    return out


class Texts(NamedTuple):
    """Some rows of a text column: their bytes, joined, and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's rows in order, a slice at a time; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, values = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


class Words(NamedTuple):
    """Words of some texts in order: byte ranges, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def words_of(texts: Texts, separators: np.ndarray) -> Words:
    """Maximal runs of bytes that are not separators; a word never crosses from one text to the next."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~separators[texts.data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = texts.bounds[1:-1]
    both = cuts[inside[cuts] & inside[cuts + 1]]
    starts[both] = True
    ends[both] = True
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(first, last, range_hashes(texts.data, first, last), np.searchsorted(first, texts.bounds))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position on, as far as ``n`` words follow."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = out * _FACTOR + hashes[k : k + size]
    return mixed(out)


def long_ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """As ``ngram_hashes``, with other values, in a time that does not depend on ``n``."""
    size = max(0, len(hashes) - n + 1)
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[len(sums) - size :] - sums[:size]) * down[:size])


def ngrams_by_text(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams inside a text, and the number of the text each lies in.

    A text of fewer words, but at least one, has its whole word sequence as its only n-gram.
    """
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    size = max(0, len(text) - n + 1)
    whole = text[:size] == text[n - 1 :][:size]
    hashes, owner = ngram_hashes(words.hashes, n)[whole], text[:size][whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        own = np.full(len(short), np.uint64(n), np.uint64)
        for k in range(n - 1):
            more = counts[short] > k
            own[more] = mixed(own[more] * _FACTOR + words.hashes[words.firsts[short[more]] + k])
        hashes, owner = np.concatenate([hashes, own]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, owner
