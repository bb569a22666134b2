"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Vectors are projected on many random lines and sorted along each.  Around
every vector, a window of fixed width holds those that are close on that
line.  Similar vectors share a window on nearly every line, others only on
some: pairs that collide often enough are verified by their true cosine.
Width and count are set so that a pair at the threshold is found with a
stated probability.

The counting runs within cells of vectors that agree in the signs of a few
more projections.  Cells keep to a fixed size as data grow; several sets of
cells together keep the promised recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.components import connected_components, in_blocks, least_reachable
from claimsmith.llm.staging import ship_package, staged

LINES = 32
#: Vectors aimed at per cell, and most that are compared in one task.
CELL, BLOCK = 1_000, 2_000
#: Chance that a pair at the threshold shares no cell, and that it collides too rarely in one.
MISSED = 0.005


def calibrated(cosine: float, cell_bits: int) -> tuple[float, int, int]:
    """Half width of the windows, collisions needed, and sets of cells for pairs of this cosine."""
    spread = math.sqrt(2 - 2 * cosine)
    half = 2 * spread
    inside = math.erf(half / spread / math.sqrt(2))
    least, missed = 0, 0.0
    while (missed := missed + math.comb(LINES, least) * inside**least * (1 - inside) ** (LINES - least)) < MISSED:
        least += 1
    together = (1 - math.acos(cosine) / math.pi) ** cell_bits
    return half, least, max(1, math.ceil(math.log(MISSED) / math.log1p(-together))) if together < 1 else 1


def colliding_pairs(vectors: np.ndarray, half: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of unit vectors that share at least ``least`` windows."""
    lines = np.random.default_rng(5).normal(size=(vectors.shape[1], LINES))
    counts = np.zeros((len(vectors), len(vectors)), np.uint8)
    for values in (vectors @ lines).T:
        order = np.argsort(values)
        ordered = values[order]
        low, high = np.searchsorted(ordered, values - half), np.searchsorted(ordered, values + half, "right")
        for own, a, b in zip(counts, low.tolist(), high.tolist()):
            own[order[a:b]] += 1
    i, j = np.nonzero(counts >= least)
    return i[i < j], j[i < j]


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Per vector its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine, in double precision, is at least
    ``cosine``; only vectors of one length are compared.  ``component_id`` is
    the least id reachable over links, and ``kept`` marks the vector of that
    id.  Null and zero vectors, and those with null or non-finite parts, have
    no links.  Equal vectors are compared once and counted as often as they occur.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = staged(rows.withColumn("node", F.when(usable, F.xxhash64("vector"))), "vectors")
    distinct = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = staged(distinct, "distinct-vectors")
    bits = max(0, math.ceil(math.log2(max(distinct.count(), 1) / CELL)))
    half, least, tables = calibrated(cosine, bits)

    def cells(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = []
            for vector in part.column("vector").to_pylist():
                planes = _planes(len(vector), tables, bits)
                keys.append(((np.array(vector) @ planes > 0).reshape(tables, bits) @ (1 << np.arange(bits))).tolist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys, pa.list_(pa.int64()))], [*part.schema.names, "cells"])

    dealt = distinct.select("node", "copies", "vector").mapInArrow(cells, "node bigint, copies bigint, vector array<double>, cells array<bigint>")
    dealt = dealt.select("*", F.posexplode("cells").alias("table", "cell")).withColumn("cell", F.xxhash64("table", "cell", F.size("vector")))
    dealt = in_blocks(staged(dealt, "cells"), "cell", "node", BLOCK)

    def compare(group: pa.Table) -> pa.Table:
        node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        table, left, right = (group[c][0].as_py() for c in ("table", "left", "right"))
        full = np.array(group["vector"].to_pylist())
        full /= np.abs(full).max(axis=1, keepdims=True)
        full /= np.linalg.norm(full, axis=1, keepdims=True)
        keys = np.array(group["cells"].to_pylist())
        i, j = colliding_pairs(full, half, least)
        # Each pair counts once: in its first common cell, and there between its own blocks.
        once = (np.minimum(block[i], block[j]) == left) & (np.maximum(block[i], block[j]) == right) & ~(keys[i, :table] == keys[j, :table]).any(axis=1)
        i, j = i[once], j[once]
        linked = np.concatenate([np.einsum("ij,ij->i", full[a], full[b]) >= cosine for a, b in zip(np.array_split(i, 1 + len(i) // 50_000), np.array_split(j, 1 + len(j) // 50_000))])
        i, j = i[linked], j[linked]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        some = links > 0
        return pa.table({"a": node[some], "b": node[least_reachable(len(node), i, j)[some]], "links": links[some].astype(np.int64)})

    found = staged(dealt.groupBy("cell", "left", "right").applyInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    groups = connected_components(found.select("a", "b")).withColumnRenamed("component", "group")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = distinct.select("node", "least", "copies").join(links, "node", "left").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    classes = staged(classes, "vector-classes")
    names = staged(classes.groupBy("group").agg(F.min("least").alias("component_id")), "vector-groups")
    classes = staged(classes.join(names, "group").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "named-vectors")
    component = F.coalesce("component_id", "id")
    return rows.join(classes, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def _planes(length: int, tables: int, bits: int) -> np.ndarray:
    if (length, tables, bits) not in _drawn:
        _drawn[length, tables, bits] = np.random.default_rng(length).normal(size=(length, tables * bits))
    return _drawn[length, tables, bits]


_drawn: dict[tuple[int, int, int], np.ndarray] = {}
