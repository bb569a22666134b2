"""The language of texts, by character models with interpolated Kneser-Ney smoothing.

For each language a model tells how likely each character is after the few
before it in its word.  A text belongs to the language whose model needs the
fewest bits for a character.  All languages share one sorted array of n-gram
hashes, so that one lookup serves all models.  Every task holds the most
frequent n-grams; words with rarer ones are joined with the table of all.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from claimsmith.llm import textarrays as ta
from claimsmith.llm.staging import ship_package, staged
from claimsmith.session import work_dir

#: Characters that a model looks at together, the predicted one included.
ORDER = 4
#: N-grams that every task holds, the most frequent ones; it bounds the size of what is broadcast.  Rarer ones are found by joins.
MODEL_GRAMS = 300_000
#: Certainty and rejection are fitted on at most so many of the texts whose hash is divisible by ``SPARED``; no counts come from those.
CALIBRATION_ROWS, SPARED = 2_000, 16
#: A text is rejected if it needs so many standard deviations more bits than the mean text of its language.
REJECTED = 4
#: N-grams that a task holds before it sums them up, and before it hands them on.
_HELD = 400_000
_GRAMS = ["lang_key", *(f"gram_{k}" for k in range(1, ORDER + 1)), *(f"before_{k}" for k in range(1, ORDER)), "place", "n"]
_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Which code points are letters; built once in each process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


@dataclass
class Spelt:
    """The distinct words of some texts as symbols, a border (0) before and after each, and where they occur."""

    symbols: np.ndarray
    starts: np.ndarray
    word: np.ndarray
    text: np.ndarray


def spell(texts: pa.Array) -> Spelt:
    """Words are runs of letters, in lower case."""
    texts = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data, _ = ta.flat_bytes(texts)
    symbols = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    words = ta.split_symbols(letters()[symbols], np.cumsum(np.append(0, lengths)), symbol_values(symbols))
    _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    length = words.ends[first] - words.starts[first] + 2
    starts = np.cumsum(np.append(0, length))
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], length)
    inner = (place > 0) & (place < np.repeat(length, length) - 1)
    spelt = np.zeros(starts[-1], np.uint32)
    spelt[inner] = symbols[(place - 1 + np.repeat(words.starts[first], length))[inner]]
    return Spelt(spelt, starts, word, ta.owners(words.offsets))


def symbol_values(symbols: np.ndarray) -> np.ndarray:
    return ta.mix((symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def grams(spelt: Spelt, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol the hash of the up to ``size`` symbols of its word that end there, and their number."""
    place = np.arange(len(spelt.symbols)) - np.repeat(spelt.starts[:-1], np.diff(spelt.starts))
    n, end = np.minimum(place + 1, size), np.arange(1, len(place) + 1)
    return ta.PrefixHash(symbol_values(spelt.symbols)).runs(end - n, end), n


def _count_grams(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every n-gram of the greatest size with the n-grams it ends in and begins with, summed up over the partition."""
    held: list[np.ndarray] = []

    def summed() -> np.ndarray:
        rows = np.concatenate(held, axis=1)
        _, first, same = np.unique(ta.mix(rows[0].view(np.uint64) ^ ta.mix(rows[ORDER].view(np.uint64))), return_index=True, return_inverse=True)
        n = np.zeros(len(first), np.int64)
        np.add.at(n, same, rows[-1])
        return np.concatenate([rows[:-1, first], n[None]])

    for part in ta.slices(parts, "text"):
        spelt = spell(part.column("text"))
        if not len(spelt.word):
            continue
        lang = part.column("lang_key").to_numpy()[spelt.text]
        langs, lang = np.unique(lang, return_inverse=True)
        used, times = np.unique(spelt.word * len(langs) + lang, return_counts=True)
        hashes = [grams(spelt, size)[0].view(np.int64) for size in range(1, ORDER + 1)]
        length = np.diff(spelt.starts)[used // len(langs)] - 1
        begin = np.cumsum(length) - length
        # The border before a word is given, not predicted.
        at = np.arange(length.sum()) - np.repeat(begin, length) + np.repeat(spelt.starts[used // len(langs)] + 1, length)
        place = np.minimum(at - np.repeat(spelt.starts[used // len(langs)], length), ORDER - 1)
        held.append(np.stack([np.repeat(langs[used % len(langs)], length), *(h[at] for h in hashes), *(h[at - 1] for h in hashes[:-1]), place, np.repeat(times, length)]))
        if sum(h.shape[1] for h in held) > _HELD:
            held = [summed()]
            if held[0].shape[1] > _HELD // 2:
                yield pa.RecordBatch.from_arrays([*map(pa.array, held.pop())], _GRAMS)
    if held:
        yield pa.RecordBatch.from_arrays([*map(pa.array, summed())], _GRAMS)



class LanguageModels:
    """Interpolated Kneser-Ney models of several languages over one sorted array of n-gram hashes.

    For each n-gram and language ``own`` holds the discounted chance of its last
    symbol after the others, and ``rest`` the weight that shorter n-grams have
    after it.  The last row stands for n-grams that are not known.
    """

    def __init__(self, langs: list[str], least: np.ndarray, grams_: pa.Table, table: str | None = None):
        """``grams_`` has a row for each n-gram; ``table`` is where all of them are stored if ``grams_`` holds only the most frequent ones."""
        self.langs, self.least, self.table = langs, least, table
        #: How fast certainty grows with the distance to the second-best language, and the most bits that a text of each may need.
        self.steepness, self.most_bits = 8.0, np.full(len(langs), np.inf)
        self._hold(grams_["key"].to_numpy(), grams_["found"].combine_chunks())

    def _hold(self, keys: np.ndarray, found: pa.ListArray) -> None:
        self.keys, first, same = np.unique(keys, return_index=True, return_inverse=True)
        self.own = np.zeros((len(self.keys) + 1, len(self.langs)), np.float32)
        self.rest = np.ones((len(self.keys) + 1, len(self.langs)), np.float32)
        lang, own, rest = (found.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        at = np.repeat(same, pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64))
        self.own[at, lang], self.rest[at, lang] = own, rest

    def joined_by(self, keys: np.ndarray, found: pa.ListArray) -> LanguageModels:
        """The same models, which also know the given n-grams."""
        more, both = copy.copy(self), copy.copy(self)
        more._hold(keys, found)
        new = ~np.isin(more.keys, self.keys)
        both.keys = np.append(self.keys, more.keys[new])
        order = np.argsort(both.keys)
        both.keys = both.keys[order]
        both.own = np.concatenate([np.concatenate([self.own[:-1], more.own[:-1][new]])[order], self.own[-1:]])
        both.rest = np.concatenate([np.concatenate([self.rest[:-1], more.rest[:-1][new]])[order], self.rest[-1:]])
        return both

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return np.where(self.keys[at] == keys, at, len(self.keys)) if len(self.keys) else np.zeros(len(keys), int)

    def word_bits(self, spelt: Spelt) -> tuple[np.ndarray, np.ndarray]:
        """The bits that each model needs for each distinct word, and which words hold n-grams that are not known."""
        place = np.arange(len(spelt.symbols)) - np.repeat(spelt.starts[:-1], np.diff(spelt.starts))
        chance, before, unknown = self.least[None], None, np.zeros(len(place), bool)
        for size in range(1, ORDER + 1):
            at = self.find(grams(spelt, size)[0].view(np.int64))
            unknown |= at == len(self.keys)
            if size == 1:
                chance = self.own[at] + self.least
            else:
                longer = self.own[at] + self.rest[before] * chance
                chance = np.where((place + 1 >= size)[:, None], longer, chance)
            before = np.append(at[:1], at[:-1])
        bits = np.where(place[:, None] > 0, -np.log2(chance), 0)
        if not len(place):
            return bits, unknown
        return np.add.reduceat(bits, spelt.starts[:-1]), np.logical_or.reduceat(unknown, spelt.starts[:-1])

    def bits(self, texts: pa.Array) -> np.ndarray:
        """The bits that each model needs for a symbol of each text; not a number for texts without letters."""
        spelt = spell(texts)
        total, length = self._totals(spelt, self.word_bits(spelt)[0], len(texts))
        with np.errstate(invalid="ignore"):
            return total / length[:, None]

    def _totals(self, spelt: Spelt, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        length = np.bincount(spelt.text, (np.diff(spelt.starts) - 1)[spelt.word], n)
        return np.stack([np.bincount(spelt.text, words[spelt.word, lang], n) for lang in range(len(self.langs))], 1), length

    def read(self, texts: pa.Array) -> pa.StructArray:
        """For each text its number of symbols, the bits of the words that these n-grams settle, and the other words with their numbers."""
        spelt = spell(texts)
        words, unknown = self.word_bits(spelt)
        words[unknown] = 0
        total, length = self._totals(spelt, words, len(texts))
        left = unknown[spelt.word]
        pairs, n = np.unique(spelt.text[left] * max(len(unknown), 1) + spelt.word[left], return_counts=True)
        text, word = np.divmod(pairs, max(len(unknown), 1))
        names = [spelt.symbols[spelt.starts[w] + 1 : spelt.starts[w + 1] - 1].tobytes().decode("utf-32-le") for w in word]
        others = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(n, pa.int64())], ["word", "n"])
        edges = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        return pa.StructArray.from_arrays([pa.array(length), _lists(total), pa.ListArray.from_arrays(edges, others)], ["length", "total", "others"])

    def calibrate(self, bits: np.ndarray, lang: np.ndarray) -> None:
        """Fit certainty and rejection to texts of known languages that the counts don't hold."""
        if not len(bits):
            return
        steps = 2.0 ** np.arange(0, 9, 0.5)
        self.steepness = float(steps[np.argmax([np.log(certainty(bits, s)[np.arange(len(lang)), lang] + 1e-12).sum() for s in steps])])
        for i in np.unique(lang):
            own = bits[lang == i, i]
            self.most_bits[i] = own.mean() + REJECTED * own.std() if len(own) > 1 else np.inf

    def predict(self, texts: pa.Array) -> pa.StructArray:
        parts = [np.zeros((0, len(self.langs)))] + [self.bits(part) for part in ta.text_slices(texts)] if self.langs else [np.full((len(texts), 1), np.nan)]
        return self.decide(np.concatenate(parts))

    def decide(self, bits: np.ndarray) -> pa.StructArray:
        """The language of each text by the bits that each model needs for a symbol of it."""
        none = np.isnan(bits[:, 0])
        best = np.where(none[:, None], 0, bits).argmin(1) if len(bits) else np.zeros(0, int)
        rows = np.arange(len(best))
        names = pa.array([*self.langs, "und"]).take(pa.array(np.where(none, len(self.langs), best)))
        score = np.where(none, 0, certainty(np.where(none[:, None], 0, bits), self.steepness)[rows, best])
        known = ~none & (bits[rows, best] <= np.append(self.most_bits, np.inf)[best])
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(bits[rows, best], mask=none), pa.array(known)], ["lang", "score", "bits", "known"])


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def certainty(bits: np.ndarray, steepness: float) -> np.ndarray:
    """The share of each language if every bit more makes it less likely by a fixed factor."""
    weight = np.exp(-steepness * (bits - bits.min(1, keepdims=True)))
    return weight / weight.sum(1, keepdims=True)


def _chances(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The models' rows from the n-gram counts: one for each n-gram, and one for each language with its chance of a symbol never seen."""
    full = F.col("place") + 1
    sizes = [
        F.struct(
            F.lit(size).alias("size"), F.col(f"gram_{size}").alias("key"),
            (F.col(f"before_{size - 1}") if size > 1 else F.lit(0).cast("long")).alias("before"),
            (F.when(full > size, F.col(f"gram_{size + 1}")) if size < ORDER else F.lit(None).cast("long")).alias("longer"),
        )
        for size in range(1, ORDER + 1)
    ]
    # The longest n-grams, and those from a word's border on, count as often as they occur.
    # Shorter ones count once for each symbol seen before them.
    each = counts.select("lang_key", "n", F.inline(F.slice(F.array(*sizes), F.lit(1), full.cast("int"))))
    each = each.groupBy("lang_key", "size", "key", "before", "longer").agg(F.sum("n").alias("n"))
    each = each.groupBy("lang_key", "size", "key", "before").agg(F.sum(F.when(F.col("longer").isNull(), F.col("n")).otherwise(1)).alias("n"))
    each = staged(each, "language-counts")
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discounts = each.groupBy("lang_key", "size").agg(F.when((once > 0) & (twice > 0), F.try_divide(once, once + 2 * twice)).otherwise(0.5).alias("discount"))
    contexts = each.groupBy("lang_key", "size", "before").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    contexts = contexts.join(F.broadcast(discounts), ["lang_key", "size"]).withColumn("weight", F.col("discount") * F.col("kinds") / F.col("total"))
    own = each.join(contexts, ["lang_key", "size", "before"]).select("key", "lang_key", "n", ((F.col("n") - F.col("discount")) / F.col("total")).alias("own"), F.lit(None).cast("double").alias("rest"))
    rest = contexts.where("size > 1").select(F.col("before").alias("key"), "lang_key", F.col("total").alias("n"), F.lit(None).cast("double").alias("own"), F.col("weight").alias("rest"))
    rows = own.unionByName(rest).groupBy("key", "lang_key").agg(F.sum("n").alias("n"), F.coalesce(F.max("own"), F.lit(0.0)).alias("own"), F.coalesce(F.max("rest"), F.lit(1.0)).alias("rest"))
    rows = rows.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list(F.struct("lang_key", "own", "rest")).alias("found"))
    symbols = each.where("size = 1").agg(F.count_distinct("key").alias("symbols"))
    return rows, contexts.where("size = 1").crossJoin(F.broadcast(symbols)).select("lang_key", (F.col("weight") / (1 + F.col("symbols"))).alias("least"))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Learn every language named in ``lang_col`` from the whole texts of all its rows.

    Rows with a null text or language teach nothing, nor do texts without
    letters.  Repeated rows count each time.  Each language takes a column of
    the model, so there should be hundreds of them at most.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("draw"))
    spared = F.pmod("draw", F.lit(SPARED)) == 0
    names = sorted(r.lang for r in docs.select("lang").distinct().collect())
    places = F.array_position(F.lit(names), F.col("lang")) - 1 if names else F.lit(0)
    learned = docs.where(~spared).select("text", places.cast("long").alias("lang_key"))
    counts = learned.mapInArrow(_count_grams, ", ".join(f"{c} bigint" for c in _GRAMS)).groupBy(*_GRAMS[:-1]).agg(F.sum("n").alias("n"))
    rows, unseen = _chances(counts)
    table = work_dir(spark, "language-models")
    rows.write.parquet(table)
    rows = spark.read.schema(rows.schema).parquet(table)
    least = np.full(len(names), 1.0)
    for r in unseen.collect():
        least[r.lang_key] = r.least
    frequent = rows.orderBy(F.desc("n"), "key").limit(MODEL_GRAMS).select("key", "found").toArrow()
    models = LanguageModels(names, least, frequent, table if rows.count() > frequent.num_rows else None)
    if names:
        drawn = docs.where(spared).orderBy("draw").limit(CALIBRATION_ROWS).select("text", places.cast("long").alias("lang"))
        known = with_bits(drawn, models, "text").select("__bits", "lang").where(~F.isnan(F.col("__bits")[0])).toArrow()
        models.calibrate(known["__bits"].combine_chunks().flatten().to_numpy().reshape(-1, len(names)), known["lang"].to_numpy())
    return models


def with_bits(docs: DataFrame, models: LanguageModels, text_col: str) -> DataFrame:
    """``docs`` plus ``__bits``, what each model needs for a symbol of each text; not a number for texts without letters."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(models)
    if models.table is None:
        return docs.withColumn("__bits", _bits(shared)(F.col(text_col)))
    read = docs.withColumns({"__row_id": F.monotonically_increasing_id(), "__read": _reader(shared)(F.col(text_col))})
    read = staged(read, "texts-read")
    others = read.select("__row_id", F.inline("__read.others"))
    words = others.select("word").distinct()
    rows = spark.read.parquet(models.table).select("key", "found")
    found = words.select("word", F.explode(_word_keys("word")).alias("key")).join(rows, "key")
    found = found.groupBy("word").agg(F.collect_list(F.struct("key", "found")).alias("grams"))
    settled = words.join(found, "word", "left").select("word", _settler(shared)("word", "grams").alias("bits"))
    places = range(len(models.langs))
    more = others.join(settled, "word").groupBy("__row_id").agg(*[F.sum(F.col("n") * F.col("bits")[i]).alias(f"__more_{i}") for i in places])
    total = F.array(*[F.col("__read.total")[i] + F.coalesce(f"__more_{i}", F.lit(0.0)) for i in places])
    length = F.col("__read.length")
    each = F.transform(total, lambda bits: F.when(length > 0, F.try_divide(bits, length)).otherwise(float("nan")))
    return read.join(more, "__row_id", "left").select(*docs.columns, each.alias("__bits"))


def identify(docs: DataFrame, models: LanguageModels, text_col: str = "text", to: str = "language") -> DataFrame:
    """``docs`` plus the struct ``to``: lang, score, bits and known.

    ``lang`` is the learned language whose model needs the fewest bits for a
    character of the whole text, ``und`` for null texts, texts without letters,
    or if nothing was learned.  ``score`` from 0 to 1 tells how certain that is.
    ``known`` is false if the text needs more bits than nearly all texts of
    that language, so that it may well be in a language that was not learned.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    if models.table is None:
        return docs.withColumn(to, _predictor(shared)(F.col(text_col)))
    return with_bits(docs, models, text_col).withColumn(to, _decider(shared)("__bits")).drop("__bits")


_LANGUAGE = "struct<lang:string,score:double,bits:double,known:boolean>"


def _predictor(shared: Broadcast):
    @F.arrow_udf(_LANGUAGE)
    def language(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield shared.value.predict(texts)

    return language


def _decider(shared: Broadcast):
    @F.arrow_udf(_LANGUAGE)
    def language(bits: pa.Array) -> pa.Array:
        return shared.value.decide(bits.flatten().to_numpy(zero_copy_only=False).reshape(len(bits), -1))

    return language


def _bits(shared: Broadcast):
    @F.arrow_udf("array<double>")
    def bits(texts: pa.Array) -> pa.Array:
        return _lists(np.concatenate([np.zeros((0, len(shared.value.langs)))] + [shared.value.bits(part) for part in ta.text_slices(texts)]))

    return bits


def _reader(shared: Broadcast):
    @F.arrow_udf("struct<length:double,total:array<double>,others:array<struct<word:string,n:bigint>>>")
    def read(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([shared.value.read(part) for part in ta.text_slices(texts)] or [shared.value.read(texts)])

    return read


@F.arrow_udf(ArrayType(LongType()))
def _word_keys(words: pa.Array) -> pa.Array:
    """The hashes of all n-grams of each word."""
    spelt = spell(words)
    keys = np.stack([grams(spelt, size)[0].view(np.int64) for size in range(1, ORDER + 1)], 1)
    return pa.array([np.unique(keys[spelt.starts[w] : spelt.starts[w + 1]]) for w in spelt.word], pa.list_(pa.int64()))


def _settler(shared: Broadcast):
    @F.arrow_udf("array<double>")
    def bits(words: pa.Array, rows: pa.Array) -> pa.Array:
        """The bits of each word by the n-grams that every task holds and those in ``rows``."""
        rows, spelt = rows.flatten(), spell(words)
        models = shared.value.joined_by(rows.field("key").to_numpy(zero_copy_only=False), rows.field("found"))
        return _lists(models.word_bits(spelt)[0][spelt.word])

    return bits
