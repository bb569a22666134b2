"""Which windows of a text also stand elsewhere, found without comparing pairs of texts.

All windows of a text are grouped into runs that share an anchor (see
``textarrays.anchored_runs``), so a long repeated passage is a handful of
rows.  A run whose whole context is repeated is settled by counting equal
contexts.  Only where different contexts share an anchor, at the edges of a
repeated passage, are single windows compared.  Every step groups by hash,
with partial sums before the shuffle: a passage in a million documents
makes no pairs and no large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import textarrays as ta
from claimsmith.llm.staging import staged

RUNS = "row_id bigint, place bigint, low int, high int, gram bigint, context bigint"
WINDOWS = "gram bigint, context bigint, n bigint, first bigint, share int, windows binary, starts binary"
#: Contexts of one anchor whose windows a task compares; with more of them, the anchor's windows are dealt to several tasks by hash.
CONTEXTS = 5_000
Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each UTF-8 byte is a symbol."""
    data, offsets = ta.flat_bytes(texts)
    return ta.byte_values(data), offsets


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word between white space is a symbol."""
    words = ta.find_words(*ta.flat_bytes(texts), ta.SPACED)
    return words.hashes, words.offsets


def batch_runs(part: pa.RecordBatch, symbols: Symbols, length: int, gram: int) -> tuple[ta.Runs, np.ndarray]:
    """The anchored runs of a batch with a text column, and the first symbol of each run's text."""
    values, offsets = symbols(part.column("text"))
    runs = ta.anchored_runs(ta.PrefixHash(values), offsets, length, gram)
    return runs, offsets[:-1][runs.text]


def run_rows(part: pa.RecordBatch, runs: ta.Runs, base: np.ndarray, keep: np.ndarray | slice = slice(None)) -> pa.RecordBatch:
    """Runs of a batch with row_id and place as rows; low and high count from the start of the text."""
    ids, places = (part.column(c).to_numpy(zero_copy_only=False)[runs.text[keep]] for c in ("row_id", "place"))
    columns = [ids, places, (runs.low - base)[keep].astype(np.int32), (runs.high - base)[keep].astype(np.int32), runs.gram[keep], runs.context[keep]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], RUNS.replace(",", "").split()[::2])


def removed(spans: pa.Array) -> Iterator[np.ndarray | None]:
    """Per row the merged, sorted ranges as an array of (first, stop), or None where there are none."""
    rows = spans.flatten()
    ranges = np.stack([rows.field(0).to_numpy(), rows.field(1).to_numpy()], 1)
    at = 0
    for n in np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(int).tolist():
        own = ranges[at : at + n]
        at += n
        if not n:
            yield None
            continue
        own = own[np.argsort(own[:, 0], kind="stable")]
        reach = np.maximum.accumulate(own[:, 1])
        new = np.flatnonzero(np.append(True, own[1:, 0] > reach[:-1]))
        yield np.stack([own[new, 0], reach[np.append(new[1:], n) - 1]], 1)


def repeated_ranges(docs: DataFrame, runs: DataFrame, symbols: Symbols, length: int, keep_first: bool) -> DataFrame:
    """Per ``row_id`` the ranges of symbols covered by repeated windows, as ``spans``.

    ``docs`` has row_id and text; ``runs`` holds at least the runs
    whose anchor occurs more than once.  With
    ``keep_first`` a window counts as repeated if it stands in a document of
    a smaller place, otherwise if it starts anywhere else.
    """
    contexts = staged(
        runs.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min("place").alias("first"), F.min(F.struct("row_id", "low", "high")).alias("at")),
        "contexts",
    )
    anchors = contexts.groupBy("gram").agg(F.count("*").alias("contexts"), F.min("n").alias("least")).where("contexts > 1")
    if not keep_first:
        anchors = anchors.where("least = 1")
    examples = contexts.join(anchors.select("gram", "contexts"), "gram")
    examples = examples.groupBy(F.col("at.row_id").alias("row_id")).agg(
        F.collect_list(F.struct("at.low", "at.high", "gram", "context", "n", "first", "contexts")).alias("examples")
    )
    most = CONTEXTS
    windows = docs.select("row_id", "text").join(examples, "row_id").select("text", "examples").mapInArrow(
        lambda parts: _windows(parts, symbols, length, most), WINDOWS
    )
    windows = windows.repartition("gram", "share").sortWithinPartitions("gram", "share")
    partly = windows.mapInArrow(lambda parts: _compare(parts, keep_first), "gram bigint, context bigint, starts array<int>")
    partly = partly.groupBy("gram", "context").agg(F.array_sort(F.flatten(F.collect_list("starts"))).alias("starts"))
    repeated = contexts.join(partly, ["gram", "context"], "left").where("n > 1 or starts is not null")
    repeated = staged(repeated.select("gram", "context", "n", "first", "starts"), "repeated-contexts")
    whole = (F.col("place") > F.col("first")) if keep_first else (F.col("n") > 1)
    one = F.array(F.struct(F.col("low").alias("first"), (F.col("high") + length).alias("stop")))
    some = F.transform("starts", lambda i: F.struct((F.col("low") + i).alias("first"), (F.col("low") + i + length).alias("stop")))
    found = runs.join(repeated, ["gram", "context"]).select("row_id", F.when(whole, one).otherwise(some).alias("spans"))
    return found.where("spans is not null").groupBy("row_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _windows(parts: Iterator[pa.RecordBatch], symbols: Symbols, length: int, most: int) -> Iterator[pa.RecordBatch]:
    """The hashes of all windows of each example run; those of a hot anchor in shares, each with the places of its windows."""
    names = WINDOWS.replace(",", "").split()[::2]
    for part in ta.slices(parts, "text"):
        values, offsets = symbols(part.column("text"))
        hashes = ta.PrefixHash(values)
        lists = part.column("examples")
        rows = lists.flatten()
        base = np.repeat(offsets[:-1], lists.value_lengths().to_numpy())
        low, high = (base + rows.field(i).to_numpy() for i in (0, 1))
        n = high - low + 1
        shares = (rows.field(6).to_numpy() - 1) // most + 1
        for some in (np.flatnonzero(shares == 1), np.flatnonzero(shares > 1)):
            cuts = np.cumsum(np.append(0, n[some]))
            row = np.repeat(np.arange(len(some)), n[some])
            place = np.arange(cuts[-1]) - cuts[row]
            starts = place + low[some][row]
            data = np.asarray(hashes.runs(starts, starts + length)).view(np.uint64)
            share, places = np.zeros(len(some), np.int32), pa.nulls(len(some), pa.binary())
            if len(some) and shares[some[0]] > 1:
                dealt = (data % shares[some][row].astype(np.uint64)).astype(np.int32)
                order = np.lexsort((dealt, row))
                data, place, row, dealt = data[order], place[order], row[order], dealt[order]
                edges = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (dealt[1:] != dealt[:-1])))
                some, share, cuts = some[row[edges]], dealt[edges], np.append(edges, len(row))
                places = _binary(place.astype(np.int32), cuts)
            kept = [rows.field(i).take(pa.array(some)) for i in range(2, 6)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(share), _binary(data, cuts), places], names)


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The stretches of an array between ``cuts`` as bytes."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((data.itemsize * cuts).astype(np.int32)), pa.py_buffer(data)])


def _compare(parts: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Find the repeated windows of contexts that share an anchor; rows come sorted by anchor and share."""
    held: list[pa.RecordBatch] = []
    for part in parts:
        gram, share = (part.column(c).to_numpy() for c in ("gram", "share"))
        edges = np.flatnonzero((np.diff(gram) != 0) | (np.diff(share) != 0)) + 1
        if held and part.num_rows:
            last = held[-1]
            if (last.column("gram")[-1].as_py(), last.column("share")[-1].as_py()) != (gram[0], share[0]):
                yield _shared_windows(held, keep_first)
                held = []
        if len(edges):
            yield _shared_windows([*held, part.slice(0, edges[-1])], keep_first)
            held = []
            part = part.slice(edges[-1])
        if part.num_rows:
            held.append(part)
    if held:
        yield _shared_windows(held, keep_first)


def _shared_windows(parts: list[pa.RecordBatch], keep_first: bool) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    gram, context, n, first = (table.column(c).to_numpy() for c in ("gram", "context", "n", "first"))
    data, places = table.column("windows").to_pylist(), table.column("starts").to_pylist()
    windows = np.frombuffer(b"".join(data), np.uint64)
    row = np.repeat(np.arange(len(data)), [len(w) // 8 for w in data])
    start = np.concatenate([np.arange(len(w) // 8) if p is None else np.frombuffer(p, np.int32) for w, p in zip(data, places)])
    order = np.lexsort((windows, gram[row]))
    windows, row, start = windows[order], row[order], start[order]
    edge = np.flatnonzero(np.append(True, (windows[1:] != windows[:-1]) | (gram[row[1:]] != gram[row[:-1]])))[: len(row)]
    size = np.diff(np.append(edge, len(row)))
    if not len(row):
        hit = np.zeros(0, bool)
    elif keep_first:
        hit = np.repeat(np.minimum.reduceat(first[row], edge), size) < first[row]
    else:
        hit = (np.repeat(size, size) > 1) & (n[row] == 1)
    row, start = row[hit], start[hit]
    order = np.argsort(row, kind="stable")
    row, start = row[order], start[order]
    rows, at = np.unique(row, return_index=True)
    starts = pa.ListArray.from_arrays(pa.array(np.append(at, len(row)).astype(np.int32)), pa.array(start.astype(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(gram[rows]), pa.array(context[rows]), starts], ["gram", "context", "starts"])
