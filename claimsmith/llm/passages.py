"""Removal of passages that stand in an earlier document, with a count-min prefilter.

The first pass sketches how often each anchor of a 50-word window occurs; an
anchor occurs at least as often as any window around it, so the estimate is
never too low.  The second pass groups exactly, but only the windows that the
sketch takes for repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import repeats, sketches
from claimsmith.llm import textarrays as ta
from claimsmith.llm.staging import join_by_row, ship_package, staged, with_row_ids

WINDOW, ANCHOR = 50, 26
#: Cells of the sketch as a power of two.  More cells let fewer single windows through; none is ever lost.
SKETCH_BITS = 25


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sketch_bits: int = SKETCH_BITS, to: str = "kept") -> DataFrame:
    """``docs`` plus the struct ``to``: text without repeated passages, n_words, n_removed.

    Words stand between white space.  A word goes if a window of 50 words
    around it also starts in a document with a smaller id; windows are judged
    on the texts as given.  Kept words are joined by one space.  Null and
    empty texts have no words.  Documents of one id don't affect each other,
    and a document without an id neither loses words nor makes others lose them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = with_row_ids(docs, id_col, "documents-with-ids")
    texts = docs.select(F.col("__row_id").alias("row_id"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("place"))
    texts = texts.where("place is not null")

    def anchors(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        for some in ta.slices(iter([part]), "text"):
            yield repeats.batch_runs(some, repeats.word_symbols, WINDOW, ANCHOR)[0].gram

    sketch = spark.sparkContext.broadcast(sketches.merged_counts(texts.select("text"), anchors, sketch_bits))

    def candidates(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(parts, "text"):
            runs, base = repeats.batch_runs(part, repeats.word_symbols, WINDOW, ANCHOR)
            yield repeats.run_rows(part, runs, base, sketches.may_repeat(sketch.value, runs.gram, sketch_bits))

    runs = staged(texts.mapInArrow(candidates, repeats.RUNS), "candidate-windows")
    spans = repeats.repeated_ranges(texts, runs, repeats.word_symbols, WINDOW, keep_first=True)

    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def clean(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for own, ranges in zip(text, repeats.removed(spans)):
            words = (own.as_py() or "").encode("utf-8", "surrogatepass").split()
            n = len(words)
            for first, stop in reversed([] if ranges is None else ranges.tolist()):
                del words[first:stop]
            out.append((b" ".join(words).decode("utf-8", "surrogatepass"), n, n - len(words)))
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*out)], ["text", "n_words", "n_removed"])

    return join_by_row(docs, spans, "spans").withColumn(to, clean(F.col(text_col), F.col("__spans"))).drop("__row_id", "__spans")
