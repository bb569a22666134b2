"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent.  Two similar
sets share a word among the first few of each, so lines meet at those words
only.  The places of the shared word, the lengths, and the parities of the
words in 128 cells rule out nearly all chance meetings.  Each line proposes
a few earlier partners for every such word, a single one where that is close;
the full sets of the two are then compared.  Lines whose proposals all fail,
though there may be others, are looked at again with every partner, so no
match is missed, and a large group of near copies never turns into all of its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import sketches
from claimsmith.llm import textarrays as ta
from claimsmith.llm.near_documents import set_keys
from claimsmith.llm.staging import join_by_row, ship_package, staged, with_row_ids

#: Cells in which word frequencies are counted, as a power of two; words of one cell only blur the order.
FREQUENCY_BITS = 21
#: Cells of the filters that tell wanted lines and words from others, as a power of two; a few too many only cost time.
FILTER_BITS = 23
#: Rows of an index that are compared at once, and lines that a task remembers to pass copies on only once.
HELD = 100_000
#: Earlier partners that a line proposes at a word before it leaves the others for later.
TRIES = 32
#: Bits of a word's hash that identify it; the rest number the lines of a slice.
_WORD_BITS = 43
_ENTRIES = "word bigint, place bigint, row_id bigint, line int, key bigint, n int, at int, odd_0 bigint, odd_1 bigint"


def line_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct words of every line, where each set begins, the line's text, and its number there."""
    data, offsets = ta.flat_bytes(texts)
    words = ta.find_words(data, offsets, ta.SPACED, lower=True)
    breaks = np.cumsum(np.append(0, data == 10))
    text = ta.owners(words.offsets)
    # A line is known by the breaks before it, counted over all texts, plus one for each earlier text.
    begins = np.diff(breaks[words.starts] + text, prepend=-1) != 0
    line = np.cumsum(begins) - 1
    ids = words.hashes >> np.uint64(64 - _WORD_BITS)
    if len(line) and line[-1] >> (64 - _WORD_BITS):
        order = np.lexsort((ids, line))
        ids, line = ids[order], line[order]
    else:
        both = np.sort(line.astype(np.uint64) << np.uint64(_WORD_BITS) | ids)
        ids, line = both & np.uint64((1 << _WORD_BITS) - 1), (both >> np.uint64(_WORD_BITS)).astype(np.int64)
    new = np.append(True, (ids[1:] != ids[:-1]) | (line[1:] != line[:-1]))[: len(line)]
    ids, line = ids[new], line[new]
    first = np.flatnonzero(begins)
    number = breaks[words.starts[first]] - breaks[offsets[text[first]]]
    return ids << np.uint64(64 - _WORD_BITS), np.searchsorted(line, np.arange(len(first) + 1)), text[first], number


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_cent: int = 80, to: str = "kept") -> DataFrame:
    """``docs`` plus the struct ``to``: text without repeated lines, n_lines, n_removed.

    A line goes if an earlier line is similar: its document has a smaller id,
    or it stands above in the same one.  Similar means that of the distinct
    words of both at least ``per_cent`` hundredths are shared, without regard
    to the case of A to Z.  Whether the earlier line goes too doesn't matter.
    Lines without words stay.  A null text has no lines and stays null;
    documents without an id come last, and of rows that share an id any order
    may count.  Lines that have a rare word in common are compared in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = with_row_ids(docs, id_col, "documents-with-ids")
    place = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(F.col("__row_id").alias("row_id"), place.alias("place"), F.col(text_col).alias("text"))
    lines = staged(texts.mapInArrow(_keys, "row_id bigint, place bigint, line int, key bigint"), "lines")
    first = F.struct("place", "row_id", "line")
    sets = lines.groupBy("key").agg(F.min(first).alias("first"), F.count("*").alias("copies"))
    later = _later_matches(texts, per_cent).withColumn("later", F.lit(True))
    gone = sets.join(later, "key", "left").where("copies > 1 or later")
    removed = lines.select("row_id", "line", "key", first.alias("own")).join(gone, "key").where("later or own > first")
    removed = removed.groupBy("row_id").agg(F.collect_list("line").alias("lines"))

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_removed:bigint>")
    def clean(text: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for own, gone in zip(text.to_pylist(), lines.to_pylist()):
            rows = [] if own is None else own.split("\n")
            drop = set(gone or ())
            kept = own if not drop else "\n".join(r for i, r in enumerate(rows) if i not in drop)
            out.append((kept, len(rows), len(drop)))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))], ["text", "n_lines", "n_removed"])

    return join_by_row(docs, removed, "lines").withColumn(to, clean(F.col(text_col), F.col("__lines"))).drop("__row_id", "__lines")


def _keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with words, and a key that lines with the same words share."""
    for part in ta.slices(parts, "text", ta.SMALL_SLICE_BYTES):
        values, offsets, text, number = line_sets(part.column("text"))
        ids, places = (part.column(c).to_numpy(zero_copy_only=False)[text] for c in ("row_id", "place"))
        yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, places, number.astype(np.int32), set_keys(values, offsets)))], ["row_id", "place", "line", "key"])


def _later_matches(texts: DataFrame, per_cent: int) -> DataFrame:
    """The keys of lines that are similar to another line whose first copy is earlier."""
    context = texts.sparkSession.sparkContext

    def words(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        for some in ta.text_slices(part.column("text"), ta.SMALL_SLICE_BYTES):
            yield ta.find_words(*ta.flat_bytes(some), ta.SPACED, lower=True).hashes

    def filter_of(rows: DataFrame, values=lambda part: iter([part.column(0).to_numpy()])):
        """A filter that knows every value that ``values`` finds in ``rows``."""
        return context.broadcast(sketches.merged_counts(rows, values, FILTER_BITS, rows=1, most=1)[0])

    often = context.broadcast(sketches.merged_counts(texts.select("text"), words, FREQUENCY_BITS, rows=1, most=(1 << 31) - 1)[0])

    def compared(wanted) -> tuple[DataFrame, DataFrame]:
        """For lines with proposals whether any of those is similar and whether there may be others; and the words of all lines in them."""
        entries = texts.mapInArrow(lambda parts: _index(parts, per_cent, often, wanted), _ENTRIES)
        entries = entries.repartition("word").sortWithinPartitions("word", "place", "row_id", "line")
        pairs = entries.mapInArrow(lambda parts: _proposals(parts, per_cent, wanted), "key bigint, earlier bigint, more boolean")
        pairs = staged(pairs.groupBy("key", "earlier").agg(F.max("more").alias("more")), "line-pairs")
        known = filter_of(pairs.select(F.explode(F.array("key", "earlier"))))
        sets = texts.select("text").mapInArrow(lambda parts: _full_sets(parts, known), "key bigint, words array<bigint>")
        sets = staged(sets.groupBy("key").agg(F.first("words").alias("words")), "line-words")
        both = pairs.join(sets, "key").join(sets.select(F.col("key").alias("earlier"), F.col("words").alias("others")), "earlier")
        shared = F.size(F.array_intersect("words", "others"))
        similar = shared * 100 >= (F.size("words") + F.size("others") - shared) * per_cent
        return both.groupBy("key").agg(F.max(similar).alias("similar"), F.max("more").alias("more")), sets

    found, sets = compared(None)
    found = staged(found, "compared-lines")
    missed = found.where("more and not similar").join(sets, "key")
    if missed.isEmpty():
        return found.where("similar").select("key")

    def rarest(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = part.column(0)
        values, offsets = words.flatten().to_numpy().view(np.uint64), np.cumsum(np.append(0, words.value_lengths().to_numpy()))
        order, _, keep = _prefixes(values, offsets, per_cent, often.value)
        yield values[order][keep]

    wanted = filter_of(missed.select("key")), filter_of(missed.select("words"), rarest)
    again = compared(wanted)[0].where("similar").select("key")
    return found.where("similar").select("key").unionAll(again).distinct()


def _known(keys: np.ndarray, shared) -> np.ndarray:
    return shared.value[sketches.cells(keys, FILTER_BITS)[0]] > 0


def _prefixes(values: np.ndarray, offsets: np.ndarray, per_cent: int, often: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each set from rare to frequent, their places, and which of them two similar sets need to meet."""
    n = np.diff(offsets)
    owner = np.repeat(np.arange(len(n)), n)
    frequency = often[sketches.cells(values, FREQUENCY_BITS)[0]].astype(np.int64)
    # Equally frequent words stay in the order of their hashes.
    order = np.argsort(owner << 31 | frequency, kind="stable")
    at = np.arange(len(owner)) - offsets[owner]
    # A word that occurs in no other line leads to no partner.
    return order, at, (at < (n - (n * per_cent + 99) // 100 + 1)[owner]) & (frequency[order] > 1)


def _index(parts: Iterator[pa.RecordBatch], per_cent: int, often, wanted) -> Iterator[pa.RecordBatch]:
    """The rarest words of each distinct line, as many as two similar lines need to meet."""
    seen = np.zeros((2, 0), np.int64)
    for part in ta.slices(parts, "text", ta.SMALL_SLICE_BYTES):
        values, offsets, text, number = line_sets(part.column("text"))
        ids, places = (part.column(c).to_numpy(zero_copy_only=False)[text] for c in ("row_id", "place"))
        n, keys = np.diff(offsets), np.asarray(set_keys(values, offsets)).view(np.int64)
        # Copies within a partition are passed on once, or again if they are earlier than the one passed on.
        order = np.lexsort((number, ids, places, keys))
        order = order[np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(order)]]
        if seen.shape[1] and len(order):
            at = np.minimum(np.searchsorted(seen[0], keys[order]), seen.shape[1] - 1)
            order = order[(seen[0, at] != keys[order]) | (seen[1, at] >= places[order])]
        new = np.concatenate([seen if seen.shape[1] < HELD else seen[:, :0], np.stack([keys[order], places[order]])], axis=1)
        new = new[:, np.lexsort(new[::-1])]
        seen = new[:, np.append(True, new[0, 1:] != new[0, :-1])[: new.shape[1]]]
        chosen = np.zeros(len(n), bool)
        # Where one more word is too great a difference, only equal sets are similar, and those share a key.
        chosen[order] = (n[order] * 100 >= (n[order] + 1) * per_cent)
        if wanted and len(n):
            chosen &= np.logical_or.reduceat(_known(values, wanted[1]), offsets[:-1])
        values, n, chosen = values[np.repeat(chosen, n)], n[chosen], np.flatnonzero(chosen)
        offsets, owner = np.cumsum(np.append(0, n)), np.repeat(np.arange(len(n)), n)
        order, at, keep = _prefixes(values, offsets, per_cent, often.value)
        if wanted:
            keep &= _known(values[order], wanted[1])
        cell = (values >> np.uint64(64 - _WORD_BITS)).astype(np.uint64) & np.uint64(127)
        bit = np.uint64(1) << (cell & np.uint64(63))
        odd = [np.bitwise_xor.reduceat(np.where(cell >> np.uint64(6) == half, bit, np.uint64(0)), offsets[:-1]).view(np.int64) if len(n) else n for half in (0, 1)]
        line, word, at = owner[keep], values[order][keep].view(np.int64), at[keep]
        source = chosen[line]
        columns = [word, places[source], ids[source], number[source].astype(np.int32), keys[source], n[line].astype(np.int32), at.astype(np.int32), *(o[line] for o in odd)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], [c.split()[0] for c in _ENTRIES.split(", ")])


def _proposals(parts: Iterator[pa.RecordBatch], per_cent: int, wanted) -> Iterator[pa.RecordBatch]:
    """Pairs of lines that meet at a word and may be similar; the rows of a word stay together."""
    held: list[pa.RecordBatch] = []
    for part in parts:
        word = part.column("word").to_numpy()
        last = int(np.searchsorted(word, word[-1])) if len(word) else 0
        if last and sum(h.num_rows for h in held) + last >= HELD:
            yield _partners(pa.Table.from_batches([*held, part.slice(0, last)]), per_cent, wanted)
            held, part = [], part.slice(last)
        held.append(part)
    if held:
        yield _partners(pa.Table.from_batches(held), per_cent, wanted)


def _partners(rows: pa.Table, per_cent: int, wanted) -> pa.RecordBatch:
    """For each line at each word the nearest earlier lines that may be similar, or all of them for ``wanted`` lines.

    Each row is compared with the one before, the one before that, and so on,
    all rows at once.  A row is through once it has found ``TRIES`` partners,
    or one that is similar even if the parities hide more differing words than usual.
    The last partner is marked where ``more`` rows of the word are left.
    """
    word, key, n, at, *odd = (rows.column(c).to_numpy() for c in ("word", "key", "n", "at", "odd_0", "odd_1"))
    # Of a line's copies only the first counts.
    order = np.lexsort((np.arange(len(key)), key, word))
    copy = np.append(False, (key[order[1:]] == key[order[:-1]]) & (word[order[1:]] == word[order[:-1]]))[: len(order)]
    first = np.sort(order[~copy])
    word, key, n, at, *odd = (c[first] for c in (word, key, n.astype(np.int64), at.astype(np.int64), *odd))
    i = np.flatnonzero(_known(key, wanted[0])) if wanted else np.arange(len(key))
    found, step, left = [np.zeros((3, 0), np.int64)], 1, np.full(len(key), TRIES)
    while len(i):
        i = i[i >= step]
        i = i[word[i] == word[i - step]]
        j = i - step
        total = n[i] + n[j]
        near = np.flatnonzero((np.minimum(n[i] - at[i], n[j] - at[j]) + np.minimum(at[i], at[j])) * (100 + per_cent) >= total * per_cent)
        differ = sum(np.bitwise_count((o[i[near]] ^ o[j[near]]).view(np.uint64)).astype(np.int64) for o in odd)
        close = differ * (100 + per_cent) <= total[near] * (100 - per_cent)
        near, differ = near[close], differ[close]
        if not wanted:
            left[i[near]] -= 1
            likely = differ + differ * differ // 64 + 2
            left[i[near[likely * (100 + per_cent) <= total[near] * (100 - per_cent)]]] = 0
        own, other = i[near], j[near]
        more = (left[own] == 0) & (other > 0) & (word[other - 1] == word[own])
        found.append(np.stack([key[own], key[other], more]))
        i = i[left[i] > 0]
        step += 1
    keys, earlier, more = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(earlier), pa.array(more.astype(bool))], ["key", "earlier", "more"])


def _full_sets(parts: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    """The words of all lines that are to be compared, once for the copies within a slice."""
    for part in ta.slices(parts, "text", ta.SMALL_SLICE_BYTES):
        values, offsets, _, _ = line_sets(part.column("text"))
        keys, first = np.unique(np.asarray(set_keys(values, offsets)).view(np.int64), return_index=True)
        some = _known(keys, known)
        keys, first = keys[some], first[some]
        n = offsets[first + 1] - offsets[first]
        ends = np.cumsum(np.append(0, n))
        words = values[np.arange(ends[-1]) - np.repeat(ends[:-1] - offsets[first], n)].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.ListArray.from_arrays(ends.astype(np.int32), words)], ["key", "words"])
