"""Toxicity scores from averaged subword vectors.

Every word is a bag of byte n-grams, hashed into a table of vectors.  A
passage is the average of its words' vectors, and a linear softmax over that
average gives its score.  Vectors and softmax are trained together.  A
misspelt or inflected insult shares most n-grams with the spelling seen in
training and so gets a similar vector.

A document is as toxic as its worst passage: training and scoring look at
the neighbouring words of the greatest mean weight.  Averaging over a whole
long document would drown a few insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import textarrays as ta
from claimsmith.llm.staging import ship_package

#: Labelled documents that a model is trained on at most; it bounds the driver's time and memory.
TRAINING_ROWS = 5_000
#: Words of a passage.
PASSAGE = 12
GRAM_SIZES = (3, 4, 5, 6)
TABLE_BITS, DIMENSIONS = 17, 6


@dataclass
class WordGrams:
    """The words of some texts, and for each gram size the table row of the gram at every byte."""

    words: ta.Words
    rows: list[np.ndarray]

    def bounds(self, size: int, words: slice | np.ndarray = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """The range of grams that lie within each word, its two borders included."""
        low = self.words.starts[words] - 1
        return low, np.maximum(low, self.words.ends[words] + 2 - size)


def word_grams(texts: pa.Array) -> WordGrams:
    """Find words without regard to case; every other character is a border."""
    texts = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    space = pa.scalar(" ", pa.large_string())
    data, offsets = ta.flat_bytes(pc.binary_join_element_wise(space, texts, space, pa.scalar("", pa.large_string())))
    data = np.where(ta.ALPHANUMERIC[data], data, np.uint8(32))
    hashes = ta.PrefixHash(ta.byte_values(data))
    shift = np.uint64(64 - TABLE_BITS)
    rows = [(hashes.grams(n) >> shift).astype(np.int32) for n in GRAM_SIZES]
    return WordGrams(ta.find_words(data, offsets, ta.ALPHANUMERIC), rows)


def word_weights(grams: WordGrams, toward: np.ndarray) -> np.ndarray:
    """Each word's mean over its grams of ``toward``, the table's vectors seen from the softmax."""
    total, count = np.zeros(len(grams.words.starts)), np.zeros(len(grams.words.starts))
    for size, rows in zip(GRAM_SIZES, grams.rows):
        sums = np.zeros(len(rows) + 1)
        np.cumsum(toward[rows], out=sums[1:])
        low, high = grams.bounds(size)
        total += sums[np.minimum(high, len(rows))] - sums[np.minimum(low, len(rows))]
        count += high - low
    return total / np.maximum(count, 1)


def drop_repeats(weights: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Let a word count once in a passage: repeats within its length weigh nothing, so that repetition alone is never toxic."""
    order = np.argsort(words, kind="stable")
    text = ta.owners(offsets)[order]
    again = (np.diff(order) < PASSAGE) & (words[order[1:]] == words[order[:-1]]) & (text[1:] == text[:-1])
    weights = weights.copy()
    weights[order[1:][again]] = 0
    return weights


def top_passages(weights: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the first word and length of its heaviest passage, and the passage's mean weight."""
    sums = np.cumsum(np.append(0.0, weights))
    n = np.diff(offsets)
    first, length = offsets[:-1].copy(), np.minimum(n, PASSAGE)
    mean = (sums[first + length] - sums[first]) / np.maximum(length, 1)
    if (n > PASSAGE).any():
        windows = sums[PASSAGE:] - sums[:-PASSAGE]
        for i in np.flatnonzero(n > PASSAGE):
            own = windows[offsets[i] : offsets[i + 1] - PASSAGE + 1]
            at = int(own.argmax())
            first[i], mean[i] = offsets[i] + at, own[at] / PASSAGE
    return first, length, mean


class ToxicityModel:
    """The trained table and softmax; its size is fixed, whatever the data."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32)
        self.softmax = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.trained = False

    def toward(self) -> np.ndarray:
        return (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float64)

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int = 150, rate: float = 0.2, decay: float = 0.01) -> ToxicityModel:
        """Train on whole texts labelled 0 or 1, by Adam steps over all of them together.

        Texts of one label only, or without a common word, teach nothing and leave the model untrained.
        """
        if len(np.unique(labels)) < 2:
            return self
        counts, hashes = [], []
        for part in ta.text_slices(texts, ta.SMALL_SLICE_BYTES):
            words = word_grams(part).words
            counts.append(np.diff(words.offsets))
            hashes.append(words.hashes)
        offsets = np.cumsum(np.append(0, np.concatenate(counts)))
        known, word = np.unique(np.concatenate(hashes), return_inverse=True)
        # Words of one or two texts teach little about others: they count as words, but without a vector.
        in_texts = np.unique(word * len(texts) + ta.owners(offsets)) // len(texts)
        common = np.flatnonzero(np.bincount(in_texts, minlength=len(known)) >= 3)
        del hashes, in_texts
        number = np.full(len(known), len(common), np.int32)
        number[common] = np.arange(len(common))
        word = number[word]
        rows: dict[int, np.ndarray] = {}
        wanted = known[common]
        for part in ta.text_slices(texts, ta.SMALL_SLICE_BYTES):
            grams = word_grams(part)
            new, at = np.unique(grams.words.hashes, return_index=True)
            place = np.minimum(np.searchsorted(wanted, new), len(wanted) - 1)
            new = np.array([i for i in np.flatnonzero(wanted[place] == new) if place[i] not in rows], np.int64) if len(wanted) else []
            if len(new):
                bounds = [grams.bounds(size, at[new]) for size in GRAM_SIZES]
                for i, w in enumerate(place[new].tolist()):
                    rows[w] = np.concatenate([r[low[i] : high[i]] for r, (low, high) in zip(grams.rows, bounds)])
        if not rows:
            return self
        sizes = np.array([len(rows[w]) for w in range(len(common))])
        flat = np.concatenate([rows[w] for w in range(len(common))])
        starts = np.cumsum(sizes) - sizes
        del rows, grams, known
        moments = [(np.zeros(p.shape), np.zeros(p.shape)) for p in (self.vectors, self.softmax, self.bias)]
        chosen, target = np.flatnonzero(np.diff(offsets)), np.eye(2)[labels]
        for step in range(steps):
            if step % 10 == 0 and step != 10:
                # Whole texts at first, then the passages that weigh most so far.
                first, n = offsets[:-1][chosen], np.diff(offsets)[chosen]
                if step:
                    weight = np.append(np.add.reduceat(self.toward()[flat], starts) / sizes, 0)
                    first, n, _ = (x[chosen] for x in top_passages(drop_repeats(weight[word], word, offsets), offsets))
                place = word[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]
                text = np.repeat(np.arange(len(chosen), dtype=np.int32), n)[place < len(common)]
                seen, place = np.unique(place[place < len(common)], return_inverse=True)
                size = sizes[seen]
                edges = np.cumsum(size) - size
                own = flat[np.arange(size.sum()) - np.repeat(edges, size) + np.repeat(starts[seen], size)]
                by_row = np.argsort(own, kind="stable")
                used, row_starts = np.unique(own[by_row], return_index=True)
                gram_word = np.repeat(np.arange(len(seen)), size)[by_row]
            vectors = np.add.reduceat(self.vectors[own], edges) / size[:, None]
            average = np.stack([np.bincount(text, vectors[place, d], len(chosen)) for d in range(DIMENSIONS)], 1) / n[:, None]
            logits = average @ self.softmax + self.bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - target[chosen]) / len(chosen)
            back = (error @ self.softmax.T) / n[:, None]
            to_word = np.stack([np.bincount(place, back[text, d], len(seen)) for d in range(DIMENSIONS)], 1) / size[:, None]
            to_row = np.add.reduceat(to_word[gram_word], row_starts) + decay / len(chosen) * self.vectors[used]
            gradients = ((self.vectors, used, to_row), (self.softmax, ..., average.T @ error), (self.bias, ..., error.sum(0)))
            for (p, at, g), (mean, square) in zip(gradients, moments):
                mean[at] += 0.1 * (g - mean[at])
                square[at] += 0.01 * (g * g - square[at])
                p[at] -= rate * (mean[at] / (1 - 0.9 ** (step + 1))) / (np.sqrt(square[at] / (1 - 0.99 ** (step + 1))) + 1e-9)
        self.trained = True
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic, from 0 to 1; a text without words scores by the bias alone.

        An untrained model has nothing against any text and scores 0.
        """
        if not self.trained:
            return np.zeros(len(texts))
        toward, out = self.toward(), [np.zeros(0)]
        for part in ta.text_slices(texts, ta.SMALL_SLICE_BYTES):
            grams = word_grams(part)
            weights = drop_repeats(word_weights(grams, toward), grams.words.hashes, grams.words.offsets)
            out.append(top_passages(weights, grams.words.offsets)[2])
        return 1 / (1 + np.exp(-(np.concatenate(out) + float(self.bias[1] - self.bias[0]))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on the labelled documents, or on ``rows`` of them drawn by a hash of the id if there are more.

    Rows with a null id, text or label teach nothing.  Without labelled
    documents of both kinds the model scores every text 0.
    """
    drawn = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    drawn = drawn.dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    texts = docs.select(id_col, F.col(text_col).alias("_text")).where("_text is not null").join(drawn, id_col).orderBy(id_col, "_text").limit(2 * rows).toArrow()
    model = ToxicityModel()
    return model.fit(texts["_text"].combine_chunks(), texts["_label"].to_numpy()) if texts.num_rows else model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` plus the chance that each whole text is toxic; null and empty texts get the score of no words at all."""
    ship_package(docs.sparkSession)
    scorer = _scorer(docs.sparkSession.sparkContext.broadcast(model))
    return docs.withColumn(to, scorer(F.col(text_col)))


def _scorer(shared: Broadcast):
    @F.arrow_udf("double")
    def toxicity(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array(shared.value.score(texts))

    return toxicity
