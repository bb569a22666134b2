"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted one word longer at a time.  Units (words at first, then
the phrases found so far) and words are numbered from frequent to rare.  The
numbers span a plane that is cut into square tiles.  Near its corner nearly
every cell is hit, so there a pair is counted at its own address in a dense
array; the rest are counted by sorting.  Only phrases that are frequent enough
become units of the next turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.llm import sketches
from claimsmith.llm import textarrays as ta
from claimsmith.llm.staging import ship_package, staged

#: Units and words that get a number, and the side of a tile; both bound what a task holds.
NUMBERED, SIDE = 1 << 13, 1 << 10
#: A tile is dense if this share of its cells is hit at once.
DENSE = 1 / 8
#: Neighbours that a task holds before it counts them.
HELD = 2_000_000
#: Cells of the filter that tells frequent phrases from others, as a power of two.
FILTER_BITS = 24

#: Pieces of a text end at these bytes, words also at spaces and tabs.
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORD = ~(PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09]))

_COUNTED = "left bigint, right bigint, n bigint"


def mine_phrases(
    docs: DataFrame, text_col: str = "text", group_col: str = "lang", unknown: str = "und",
    words: int = 3, least: int = 10, within_per_cent: int = 50, top: int = 2_000,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``words`` words of each group, such as a language, by cohesion.

    Words are what spaces, tabs and the marks ``.,;:!?`` leave, without regard
    to the case of A to Z; no phrase goes across a mark or a line's end.  A
    phrase must occur ``least`` times.  Cut in two parts that occur l and r
    times, a phrase of a occurrences scores a*a/(l*r) millionths, rounded down;
    its weakest cut counts, the first of equal ones.  A phrase goes if a longer
    one that holds it occurs at least ``within_per_cent`` hundredths as often.

    Returns lang (named as ``group_col``), rank, phrase, a, l, r, n (all words
    of the group) and score; equal scores go by a, then by the phrase's bytes.
    Rows with a null group count as ``unknown``; null and empty texts hold no
    words.  Repeated rows count each time.  Other columns play no part.
    """
    ship_package(docs.sparkSession)
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(unknown))
    texts = docs.select(F.col(text_col).alias("text"), group.alias("group"), F.xxhash64(group).alias("group_key"))
    counted = staged(
        texts.mapInArrow(_count_words, "key bigint, group string, phrase string, n bigint")
        .groupBy("key", "group", "phrase").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    totals = counted.groupBy("group").agg(F.sum("n").alias("total"))
    single = units = counted.where(F.col("n") >= least)
    levels = [single.select("group", "phrase", "n", F.lit(1).alias("size"))]
    for size in range(2, words + 1):
        units = staged(_extend(texts, units, single, size, least), f"phrases-of-{size}")
        levels.append(units.select("group", "phrase", "n", F.lit(size).alias("size")))
    known = reduce(DataFrame.unionAll, levels)
    return _best(_without_parts(_weakest_cuts(known), within_per_cent), totals, top).withColumnRenamed("group", group_col)


def _neighbours(part: pa.RecordBatch, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the phrases of 1 to ``size`` words from each word on, and how many words its piece still has."""
    data, offsets = ta.flat_bytes(part.column("text"))
    words = ta.find_words(data, offsets, WORD, lower=True)
    text = ta.owners(words.offsets)
    piece = np.cumsum(PIECE_ENDS[data])[words.starts] if len(data) else text
    last = np.flatnonzero(np.append((np.diff(piece) != 0) | (np.diff(text) != 0), True)[: len(text)])
    left = last[np.searchsorted(last, np.arange(len(text)))] - np.arange(len(text)) + 1 if len(text) else text
    group = part.column("group_key").to_numpy(zero_copy_only=False).view(np.uint64)
    keys = [ta.mix(words.hashes ^ group[text])]
    for k in range(1, size):
        n, longer = max(0, len(text) - k), np.zeros(len(text), np.uint64)
        longer[:n] = joined(keys[-1][:n], keys[0][k:])
        keys.append(longer)
    return keys, left


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of a phrase from those of its words but the last and of its last word."""
    return ta.mix(left * np.uint64(3) + right)


def _count_words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(parts, "text"):
        data, offsets = ta.flat_bytes(part.column("text"))
        words = ta.find_words(data, offsets, WORD, lower=True)
        group = part.column("group_key").to_numpy(zero_copy_only=False).view(np.uint64)
        keys, first, n = np.unique(ta.mix(words.hashes ^ group[ta.owners(words.offsets)]), return_index=True, return_counts=True)
        # The spellings are cut from the text bytes: a list of one-byte items, joined without copying each in Python.
        starts, length = words.starts[first], words.ends[first] - words.starts[first]
        ends = np.cumsum(length)
        chars = ta.LOWER[data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - length), length)]]
        buffers = [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(chars)]
        spelt = pa.Array.from_buffers(pa.large_string(), len(keys), buffers).cast(pa.string())
        groups = part.column("group").take(pa.array(ta.owners(words.offsets)[first]))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), groups.cast(pa.string()), spelt, pa.array(n)], ["key", "group", "phrase", "n"])


def _numbered(units: DataFrame) -> np.ndarray:
    """The keys of the most frequent units, the most frequent first."""
    return np.array([r.key for r in units.orderBy(F.desc("n"), "key").select("key").limit(NUMBERED).collect()], np.int64).view(np.uint64)


def _extend(texts: DataFrame, units: DataFrame, single: DataFrame, size: int, least: int) -> DataFrame:
    """The phrases of ``size`` words that occur ``least`` times, as key, group, phrase and n."""
    context = texts.sparkSession.sparkContext

    def keys(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield part.column("key").to_numpy().view(np.uint64)

    # All parts of a frequent phrase are frequent. The filter lets some rare ones pass, which only costs time.
    frequent = context.broadcast(sketches.merged_counts(units.select("key"), keys, FILTER_BITS, rows=1, most=1)[0])
    numbers = context.broadcast((_numbered(units), _numbered(single)))
    pairs = texts.mapInArrow(lambda parts: _count_pairs(parts, size, frequent, numbers), _COUNTED)
    pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    begin = units.select(F.col("key").alias("left"), "group", F.col("phrase").alias("begin"))
    end = single.select(F.col("key").alias("right"), F.col("phrase").alias("end"))

    @F.arrow_udf("bigint")
    def key(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(joined(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64)).view(np.int64))

    spelt = pairs.join(begin, "left").join(end, "right")
    return spelt.select(key("left", "right").alias("key"), "group", F.concat_ws(" ", "begin", "end").alias("phrase"), "n")


def _count_pairs(parts: Iterator[pa.RecordBatch], size: int, frequent: Broadcast, numbers: Broadcast) -> Iterator[pa.RecordBatch]:
    """Occurrences of each unit with the word after it, summed up over the whole partition where tiles are dense."""
    tiles: dict[int, np.ndarray] = {}
    held: list[np.ndarray] = []
    for part in ta.slices(parts, "text"):
        keys, left = _neighbours(part, size - 1)
        n = max(0, len(left) - size + 1)
        at = np.flatnonzero(left[:n] >= size)
        unit, word, rest = keys[-1][at], keys[0][at + size - 1], keys[-1][at + 1]
        known = (frequent.value[sketches.cells(unit, FILTER_BITS)[0]] > 0) & (frequent.value[sketches.cells(rest, FILTER_BITS)[0]] > 0)
        held.append(np.stack([unit[known], word[known]]))
        if sum(h.shape[1] for h in held) >= HELD:
            yield _tiled(np.concatenate(held, axis=1), tiles, numbers.value)
            held = []
    if held:
        yield _tiled(np.concatenate(held, axis=1), tiles, numbers.value)
    units, words = numbers.value
    for tile, counts in tiles.items():
        cell = np.flatnonzero(counts)
        row, column = divmod(tile, NUMBERED // SIDE)
        yield _rows(units[row * SIDE + cell // SIDE], words[column * SIDE + cell % SIDE], counts[cell])


def _tiled(pairs: np.ndarray, tiles: dict[int, np.ndarray], numbers: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Add the pairs of dense tiles to ``tiles`` and return the counts of all others."""
    unit, word = (_number(keys, known) for keys, known in zip(pairs, numbers))
    both = (unit >= 0) & (word >= 0)
    tile = np.where(both, unit // SIDE * (NUMBERED // SIDE) + word // SIDE, (NUMBERED // SIDE) ** 2)
    hits = np.bincount(tile, minlength=(NUMBERED // SIDE) ** 2 + 1)[:-1]
    loose = np.ones(len(tile), bool)
    for t in np.flatnonzero((hits >= DENSE * SIDE * SIDE) | np.isin(np.arange(len(hits)), list(tiles))).tolist():
        own = tile == t
        counts = np.bincount(unit[own] % SIDE * SIDE + word[own] % SIDE, minlength=SIDE * SIDE)
        tiles[t] = tiles[t] + counts if t in tiles else counts
        loose &= ~own
    left, right = pairs[:, loose]
    _, first, n = np.unique(joined(left, right), return_index=True, return_counts=True)
    return _rows(left[first], right[first], n)


def _number(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each key among the known ones, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known[order], keys), len(known) - 1)]
    return np.where(known[at] == keys, at, -1)


def _rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n.astype(np.int64))], ["left", "right", "n"])


def _weakest_cuts(known: DataFrame) -> DataFrame:
    """Each phrase with the cut that holds it together least: a, l, r and score."""
    words = F.split("phrase", " ", -1)
    cut = known.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"left": F.array_join(F.slice(words, 1, F.col("k")), " "), "right": F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ")})
    for part, count in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("group", F.col("phrase").alias(part), F.col("n").alias(count)), ["group", part])
    # Decimals of 38 digits hold the products; the quotient fits a long.
    a, l, r = (f"cast({c} as decimal(15,0))" for c in "nlr")
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * {a} * {a}) div ({l} * {r})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("group", "phrase", "size", F.col("n").alias("a")).agg(weakest).select("group", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def _without_parts(found: DataFrame, per_cent: int) -> DataFrame:
    """Drop phrases that mostly occur as part of a longer one."""
    words, size = F.split("phrase", " ", -1), F.col("size")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: F.array_join(F.slice(words, i, m), " ")),
        )
    )
    longer = found.where("size > 2").select("group", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("group", "phrase").agg(F.max("longer").alias("longer"))
    return found.join(longer, ["group", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {int(per_cent)} * a"))


def _best(found: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "group").select(
        "group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
