"""Removal of byte strings that occur more than once, over a growing family of suffix arrays.

The suffixes of a text that matter are those that start at an anchor: every
200-byte string holds one, at a place that depends on its bytes alone.  Each
batch of documents gets an array of its anchored suffixes, sorted by the
fingerprint of their first 80 bytes.  It is merged against the arrays of
earlier batches, which shows every suffix with a long match; two arrays of
equal size then become one of twice the size, so that a batch meets few
arrays however many came before it.  The matches are at last extended to the
exact bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import repeats
from claimsmith.llm import textarrays as ta
from claimsmith.llm.staging import join_by_row, ship_package, staged, with_row_ids

LENGTH, PREFIX = 200, 80
#: Arrivals into which a table of documents is split.
BATCHES = 4


class SuffixArrays:
    """Arrays of suffix fingerprints whose sizes are different powers of two, in batches."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in a batch and return the fingerprints (``gram``) that it shares with itself or with earlier batches."""
        counted = staged(suffixes.groupBy("gram").agg(F.count("*").alias("n")).sortWithinPartitions("gram"), "suffix-array")
        own = counted.select("gram")
        matches = [counted.where("n > 1").select("gram"), *(own.join(level, "gram") for _, level in self.levels)]
        found = staged(reduce(DataFrame.unionAll, matches), "suffix-matches")
        self.levels.append((1, own))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            merged = older.unionAll(newer).distinct().sortWithinPartitions("gram")
            self.levels.append((2 * size, staged(merged, "suffix-array")))
        return found


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES, to: str = "kept") -> DataFrame:
    """``docs`` plus the struct ``to``: the bytes left, n_bytes, n_removed and n_spans.

    Texts are taken as UTF-8.  A byte goes if a 200-byte string around it
    also starts anywhere else, in the same document or another; all copies go.
    Strings are judged on the texts as given and never reach across
    documents.  What is left may cut a character, so it is binary.  Null texts
    are empty; ids may repeat or be null.
    """
    ship_package(docs.sparkSession)
    docs = with_row_ids(docs, id_col, "documents-with-ids")
    texts = docs.select(F.col("__row_id").alias("row_id"), F.col(text_col).alias("text"), F.col("__row_id").alias("place"))

    def suffixes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(parts, "text"):
            yield repeats.run_rows(part, *repeats.batch_runs(part, repeats.byte_symbols, LENGTH, PREFIX))

    runs = staged(texts.mapInArrow(suffixes, repeats.RUNS), "suffixes")
    arrays = SuffixArrays()
    matches = [arrays.add(runs.where(F.pmod("row_id", F.lit(batches)) == i)) for i in range(batches)]
    matched = staged(reduce(DataFrame.unionAll, matches).distinct(), "matched-suffixes")
    spans = repeats.repeated_ranges(texts, staged(runs.join(matched, "gram", "left_semi"), "long-matches"), repeats.byte_symbols, LENGTH, keep_first=False)

    @F.arrow_udf("struct<data:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for own, ranges in zip(text.cast(pa.large_binary()), repeats.removed(spans)):
            data = own.as_py() or b""
            if ranges is None:
                out.append((data, len(data), 0, 0))
                continue
            cuts = [0, *ranges.ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            out.append((kept, len(data), len(data) - len(kept), len(ranges)))
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*out)], ["data", "n_bytes", "n_removed", "n_spans"])

    return join_by_row(docs, spans, "spans").withColumn(to, clean(F.col(text_col), F.col("__spans"))).drop("__row_id", "__spans")
