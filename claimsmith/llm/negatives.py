"""Hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's positives.

Anchors are grouped by direction.  For a group the rows are sorted once, by
the highest score that any member could reach, which follows from the angle
between the row and the group's centre.  All members walk down that one list,
and each stops as soon as no later row can change its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.llm.staging import ship_package, staged

#: Anchors that are held and broadcast at once; each such part walks over all rows.
PART = 8_192
#: Anchors that share a sorted list, on average.
GROUP = 64
#: Rows of a list that are scored at once.
STEP = 2_048
_FOUND = "slot bigint, score bigint, id bigint"


def quantised(vector: Column) -> Column:
    """Each component x as the integer floor(256 x), so that scores are exact and alike on every machine."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "id", label_col: str = "label", vector_col: str = "vector",
    positives: int = 5, negatives: int = 10, low_per_cent: int = 30, high_per_cent: int = 90,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a range of scores.

    The score of a row is its inner product with the anchor over components
    turned into integers.  Positives are the ``positives`` best other rows of
    the anchor's label; negatives have another label and at least
    ``low_per_cent`` and at most ``high_per_cent`` hundredths of the positive's
    score, since rows that score as high may be positives without the label.
    Higher scores come first, then smaller ids.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null id, label, vector or component, or with a
    component that isn't finite or is beyond 4 million, take no part.  Shorter
    vectors count as filled up with zeros.  Rows that repeat an id are rows of
    their own, but never partners of that id's anchor, of which the least
    label and vector count.  Other columns of ``rows`` play no part.
    """
    ship_package(rows.sparkSession)
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1 << 22))
    rows = rows.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), quantised(vector).alias("vector"), "anchor")
    labels = F.xxhash64("label").alias("label")
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    anchors = staged(anchors.select("id", labels, "vector"), "anchors")
    # As many walks as there are cores, whatever the number of files: each reports its best rows once.
    rows = rows.select("id", labels, "vector").coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    parts = -(-anchors.count() // PART)
    found = [_mine(rows, anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == p), positives, negatives, low_per_cent, high_per_cent) for p in range(parts)]
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for other in found[1:]:
        found[0] = found[0].unionAll(other)
    return found[0]


def _mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The hard negatives of one part of the anchors."""
    table = anchors.orderBy("id").toArrow()
    ids, labels = (table[c].to_numpy() for c in ("id", "label"))
    members = Members(ids, labels, matrix(table["vector"].combine_chunks()))
    n, context = len(ids), rows.sparkSession.sparkContext
    best = _walked(rows, context.broadcast(Search(members, np.arange(n), np.full(n, True), np.full(n, -np.inf), np.full(n, np.inf), positives)))
    best = staged(best, "positives").toArrow()  # a few rows for each anchor of the part
    anchor, score = best["slot"].to_numpy(), best["score"].to_numpy()
    # Positives of equal score share their negatives.
    slots, slot = np.unique(np.stack([anchor, score], axis=1), axis=0, return_inverse=True)
    slots = slots.T
    least, most = -(-slots[1] * low // 100), slots[1] * high // 100
    search = Search(members, slots[0], np.full(slots.shape[1], False), least.astype(float), most.astype(float), negatives)
    worst = _walked(rows, context.broadcast(search))
    pairs = pa.table({"anchor_id": ids[anchor], "positive_id": best["id"], "slot": slot.ravel().astype(np.int64), "positive_score": score})
    pairs = rows.sparkSession.createDataFrame(pairs)
    return pairs.join(staged(worst, "negatives"), "slot").select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of integers as the rows of a matrix, short ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products: doubles hold them up to 2**53, beyond that they are summed up as longs."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width < 1 << 53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


@dataclass
class Members:
    """Anchors and the groups they form by direction."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    groups: list[np.ndarray] = field(init=False)
    centres: np.ndarray = field(init=False)
    spread: np.ndarray = field(init=False)
    lengths: np.ndarray = field(init=False)

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        unit = self.vectors / np.maximum(self.lengths, 1)[:, None]
        rng = np.random.default_rng(5)
        centres = unit[rng.choice(len(unit), -(-len(unit) // GROUP), replace=False)] if len(unit) else unit
        for _ in range(8):
            nearest = (unit @ centres.T).argmax(1) if len(unit) else np.zeros(0, int)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, unit)
            size = np.linalg.norm(sums, axis=1)
            centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-12)[:, None], centres)
        self.groups = [g for g in (np.flatnonzero(nearest == c) for c in range(len(centres))) if len(g)]
        self.centres = centres[np.unique(nearest)]
        self.spread = np.array([_angle(unit[g] @ c).max() for g, c in zip(self.groups, self.centres)])


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


@dataclass
class Search:
    """What is looked for: each slot wants the ``most`` best rows of a range of scores for one anchor, of its label or of others."""

    members: Members
    anchor: np.ndarray
    same_label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    most: int


class Best:
    """The best rows of every slot so far, apart for each group of anchors."""

    def __init__(self, search: Search):
        self.most, self.floor = search.most, search.low.copy()
        self.slots = [np.flatnonzero(np.isin(search.anchor, g)) for g in search.members.groups]
        self.rows = [np.zeros((3, 0), np.int64) for _ in self.slots]

    def add(self, group: int, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = np.concatenate([self.rows[group], np.stack([slot, score, ids])], axis=1)
        order = np.lexsort((ids, -score, slot))
        place = np.arange(len(order)) - np.searchsorted(slot[order], slot[order])
        order, place = order[place < self.most], place[place < self.most]
        self.rows[group] = np.stack([slot[order], score[order], ids[order]])
        full = order[place == self.most - 1]
        self.floor[slot[full]] = score[full]


def walk(search: Search, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: Best) -> None:
    """Let every group of anchors walk down its list of these rows."""
    members = search.members
    length = np.linalg.norm(vectors, axis=1)
    width = min(vectors.shape[1], members.vectors.shape[1])
    unit = vectors[:, :width] / np.maximum(length, 1)[:, None]
    for group, (slots, centre, spread) in enumerate(zip(best.slots, members.centres, members.spread)):
        # No member is nearer to a row than the row's angle to the centre less the spread.
        highest = length * np.cos(np.maximum(_angle(unit @ centre[:width]) - spread, 0))
        order = np.argsort(-highest)
        for at in range(0, len(order), STEP):
            # Rounding may make a bound a little too low, hence the margin; equal scores can still win by their ids.
            bound = members.lengths[search.anchor[slots]] * highest[order[at]]
            slots = slots[best.floor[slots] <= bound + 1e-6 * np.abs(bound) + 1e-3]
            if not len(slots):
                break
            some = order[at : at + STEP]
            anchors, row = np.unique(search.anchor[slots], return_inverse=True)
            score = scores(members.vectors[anchors], vectors[some])[row]
            own = search.anchor[slots]
            fits = (score >= best.floor[slots][:, None]) & (score <= search.high[slots][:, None])
            fits &= (labels[some] == members.labels[own][:, None]) == search.same_label[slots][:, None]
            fits &= ids[some] != members.ids[own][:, None]
            i, j = np.nonzero(fits)
            best.add(group, slots[i], score[i, j], ids[some[j]])


def _walked(rows: DataFrame, search: Broadcast) -> DataFrame:
    """The best rows of each slot over all rows, with their place from 1."""

    def best(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Best(search.value)
        for part in parts:
            if part.num_rows:
                walk(search.value, part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector")), found)
        rows = np.concatenate([np.zeros((3, 0), np.int64), *found.rows], axis=1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows)], ["slot", "score", "id"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(best, _FOUND).withColumn("place", F.row_number().over(order)).where(F.col("place") <= search.value.most)
