"""Vectorised scans over many texts at once, held as flat numpy arrays.

Texts come as Arrow string columns.  Their UTF-8 bytes lie end to end, so
one numpy operation treats every text of a slice.  All hashes are 64-bit
polynomial prefix sums: the hash of any run of symbols is the difference of
two sums, brought to a common origin and mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: For scans that hold much memory for each byte, and gain nothing from more text at once.
SMALL_SLICE_BYTES = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLOCK_BITS = 21
_powers: dict[int, np.ndarray] = {}


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Which of the 256 byte values belong to words; ``excluded`` are inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


#: Words are what stands between white space.
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words are digits, lower-case Latin letters and everything outside ASCII.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def powers(n: int, base: int = _FACTOR) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16 if have is None else 2 * len(have))
        step = np.full(size, base, np.uint64)
        step[0] = 1
        have = _powers[base] = np.multiply.accumulate(step)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class PrefixHash:
    """Hashes of any runs of a symbol sequence."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values)), out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = powers(len(self.sums), _INVERSE)
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])

    def grams(self, k: int) -> np.ndarray:
        """The hash of the ``k`` symbols from each position on."""
        n = len(self.sums) - k
        return mix((self.sums[k:] - self.sums[:n]) * powers(n, _INVERSE)) if n > 0 else np.zeros(0, np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part hold about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        for at, n in _cuts(batch.column(column), size):
            yield batch.slice(at, n)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """As ``slices``, for one column."""
    for at, n in _cuts(texts, size):
        yield texts.slice(at, n)


def _cuts(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    at, offsets = 0, np.cumsum(np.append(0, pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)))
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, end - at
        at = end


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text begins; a null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of some texts: byte ranges, hashes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray, lower: bool = False) -> Words:
    """Split texts into maximal runs of the bytes marked in ``members``."""
    if lower:
        data = LOWER[data]
    return split_symbols(members[data], offsets, _BYTE_VALUES[data])


def split_symbols(inside: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    """The maximal runs of symbols that are ``inside``; a word's hash follows from the ``values`` of its symbols."""
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    stops[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = PrefixHash(values).runs(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each symbol the number of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """Where the least key of every ``width`` neighbours stands, the leftmost if several are equal.

    Works in blocks: the minimum over a window is that of a running minimum
    from the left and one from the right of a block border.  The low bits of
    a key carry its place, the high bits 43 bits of the hash.
    """
    n = len(keys) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << _BLOCK_BITS) - 1)
    found = np.empty(n, np.int64)
    step = (1 << _BLOCK_BITS) - 2 * width
    for at in range(0, n, step):
        part = keys[at : at + step + width - 1]
        m = len(part) - width + 1
        padded = np.full(-(-len(part) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
        padded[: len(part)] = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        blocks = padded.reshape(-1, width)
        left = np.minimum.accumulate(blocks, axis=1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        found[at : at + m] = (np.minimum(right[:m], left[width - 1 : width - 1 + m]) & low).astype(np.int64) + at
    return found


@dataclass
class Runs:
    """Groups of neighbouring windows that share an anchor.

    Windows of ``length`` symbols start at ``low`` to ``high`` (inclusive);
    the anchor is the gram of least hash within each of them.  ``gram`` is
    the anchor's hash, ``context`` that of all symbols the windows cover and
    of the anchor's place among them.
    """

    text: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gram: np.ndarray
    context: np.ndarray


def anchored_runs(hashes: PrefixHash, offsets: np.ndarray, length: int, gram: int) -> Runs:
    """Group all windows of ``length`` symbols by their anchor, a gram of ``gram`` symbols.

    Which gram anchors a window depends on the window's symbols alone, so
    equal windows have equal anchors at equal places, wherever they stand.
    """
    grams = hashes.grams(gram)
    anchor = sliding_argmin(grams, length - gram + 1)
    text = owners(offsets)[: len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[1:][text])
    if not len(start):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    anchor, text = anchor[start], text[start]
    new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    low, high = start[new], start[np.append(new[1:], len(start)) - 1]
    place = ((anchor[new] - low) * (length + 1) + (high - low)).astype(np.uint64)
    context = mix(hashes.runs(low, high + length) + place * np.uint64(_FACTOR))
    return Runs(text[new], low, high, grams[anchor[new]].view(np.int64), context.view(np.int64))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges."""
    delta = np.zeros(n + 1, np.int64)
    np.add.at(delta, starts, 1)
    np.add.at(delta, ends, -1)
    return np.cumsum(delta[:n]) > 0
