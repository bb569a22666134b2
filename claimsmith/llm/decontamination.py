"""Benchmark passages in training documents, found by winnowing.

Of every few neighbouring k-grams only the one with the least hash is kept
as a fingerprint.  Two texts that share a span at least as long as such a
neighbourhood keep the same fingerprint for it, so joining the fingerprints
of documents and benchmark misses no span.  Each meeting is then extended
word by word, and counts only if the whole window is equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import textarrays as ta
from claimsmith.llm.staging import ship_package, staged

FOUND = "struct<n_words:bigint,spans:array<struct<first:bigint,stop:bigint>>,items:array<string>>"
#: Meetings of fingerprints that are extended at a time.
_AT_ONCE = 100_000


class BenchmarkIndex:
    """Fingerprints of some benchmark items, with the hashes of all their words."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        self.ids, self.window = np.array(ids, dtype=object), window
        self.words = ta.find_words(*ta.flat_bytes(texts), ta.ALPHANUMERIC, lower=True)
        counts = np.diff(self.words.offsets)
        self.owner = ta.owners(self.words.offsets)
        hashes = ta.PrefixHash(self.words.hashes)
        #: For each window length: the sorted fingerprints and where they stand.
        self.tables = {}
        for length in sorted({*np.minimum(counts[counts > 0], window).tolist()}):
            texts_of_length = (counts >= length) if length == window else counts == length
            gram = gram_size(length, window)
            at = fingerprints(hashes, self.words.offsets, length, gram)
            at = at[texts_of_length[self.owner[at]]]
            prints = hashes.grams(gram)[at]
            order = np.argsort(prints, kind="stable")
            self.tables[length] = prints[order], at[order]


def gram_size(length: int, window: int) -> int:
    """Words per gram: half of a full window, all of a shorter one."""
    return (length + 1) // 2 if length == window else length


def fingerprints(hashes: ta.PrefixHash, offsets: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Where the least gram of each run of ``length`` words within a text starts."""
    anchor = ta.sliding_argmin(hashes.grams(gram), length - gram + 1)
    start = np.arange(len(anchor))
    inside = start + length <= offsets[1:][ta.owners(offsets)[: len(anchor)]]
    return np.unique(anchor[inside])


def _matches(index: BenchmarkIndex, words: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place where a benchmark window occurs: first word, length and item number."""
    hashes, owner = ta.PrefixHash(words.hashes), ta.owners(words.offsets)
    found = []
    for length, (prints, places) in index.tables.items():
        gram = gram_size(length, index.window)
        at = fingerprints(hashes, words.offsets, length, gram)
        if not len(at):
            continue
        own = hashes.grams(gram)[at]
        low, high = np.searchsorted(prints, own, "left"), np.searchsorted(prints, own, "right")
        hit = np.flatnonzero(high > low)
        for part in np.array_split(hit, 1 + int((high - low).sum()) // _AT_ONCE):
            n = (high - low)[part]
            here = np.repeat(at[part], n)
            there = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[part], n)]
            # Compare all words that a window around the shared gram can hold.
            around = np.arange(gram - length, length)
            a, b = here[:, None] + around, there[:, None] + around
            a_in, b_in = np.clip(a, 0, len(owner) - 1), np.clip(b, 0, len(index.owner) - 1)
            same = (a == a_in) & (b == b_in) & (words.hashes[a_in] == index.words.hashes[b_in])
            same &= (owner[a_in] == owner[here][:, None]) & (index.owner[b_in] == index.owner[there][:, None])
            total = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1)
            row, shift = np.nonzero(total[:, length:] - total[:, :-length] == length)
            found.append((here[row] + around[shift], np.full(len(row), length), index.owner[there[row]]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def scan(index: BenchmarkIndex, texts: pa.Array) -> pa.Array:
    """For each text its word count, the word ranges that occur in the benchmark, and the items they come from."""
    words = ta.find_words(*ta.flat_bytes(texts), ta.ALPHANUMERIC, lower=True)
    start, length, item = _matches(index, words)
    n = len(texts)
    owner = ta.owners(words.offsets)
    hit = np.zeros(len(owner) + 2, bool)
    hit[1:-1] = ta.covered(start, start + length, len(owner))
    # A range ends where the text ends, even if the next text begins with a hit.
    edge = np.zeros(len(owner) + 1, bool)
    edge[words.offsets] = True
    first = np.flatnonzero(hit[1:] & (~hit[:-1] | edge))
    stop = np.flatnonzero(hit[:-1] & (~hit[1:] | edge))
    text = owner[first] if len(first) else first
    pairs = np.unique(np.stack([owner[start], item]), axis=1) if len(start) else np.zeros((2, 0), np.int64)
    names = [sorted(set(index.ids[part]) - {None}) for part in np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, n)))]
    base = words.offsets[:-1][text]
    spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(stop - base)], ["first", "stop"])
    offsets = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.offsets)), pa.ListArray.from_arrays(offsets, spans), pa.array(names, pa.list_(pa.string()))],
        ["n_words", "spans", "items"],
    )


def _scanner(shared: Broadcast):
    """``scan`` as a column function."""
    @F.arrow_udf(FOUND)
    def found(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            pieces = [scan(shared.value, part) for part in ta.text_slices(texts)]
            yield pa.concat_arrays(pieces) if pieces else scan(shared.value, texts)

    return found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[pa.Table]:
    """The benchmark in parts of about ``block_bytes`` of text, one at a time."""
    rows = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for i in range(n):
        yield rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i).toArrow()


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = 13, block_bytes: int = 16 << 20, to: str = "found",
) -> DataFrame:
    """``docs`` plus the struct ``to``: word count, word ranges found in the benchmark, ids of the items (as text).

    Words are runs of digits, Latin letters without regard to case, and
    characters outside ASCII.  A range is covered by windows of ``window``
    words that also stand in an item; an item with fewer words counts where
    it occurs as a whole.  Null texts and texts without words match nothing,
    and neither do null items.  An item without an id is found, but not named.
    Repeated rows are treated alike; rows of one item id count as one item.  A
    column that is already named ``to`` is replaced.

    The benchmark is broadcast in blocks of at most about ``block_bytes`` of
    text (one item is never cut).  A benchmark of several blocks takes one
    pass over the documents for each, with the passes' results written in between.
    """
    ship_package(docs.sparkSession)
    columns = []
    for block in _blocks(benchmark, item_col, item_text_col, block_bytes):
        index = BenchmarkIndex(block["id"].to_pylist(), block["text"].combine_chunks(), window)
        found = _scanner(docs.sparkSession.sparkContext.broadcast(index))
        if columns:
            docs = staged(docs, "benchmark-pass")
        columns.append(f"__benchmark_{len(columns)}")
        docs = docs.withColumn(columns[-1], found(F.col(text_col)))
    if len(columns) == 1:
        return docs.withColumn(to, F.col(columns[0])).drop(*columns)
    spans = F.array_sort(F.flatten(F.array(*[F.col(c).spans for c in columns])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(c)["items"] for c in columns]))))
    both = F.struct(F.col(columns[0]).n_words.alias("n_words"), _joined(spans).alias("spans"), items.alias("items"))
    return docs.withColumn(to, both).drop(*columns)


def _joined(spans):
    """Merge overlapping or touching ranges of a sorted array."""
    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last.first.alias("first"), F.greatest(last.stop, span.stop).alias("stop"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).stop >= span.first),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)
