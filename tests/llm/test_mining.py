"""Phrases, hard negatives and languages against plain computations over small rows that the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsmith.llm import languages, negatives, phrases


def plain_phrases(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    out = set()
    for lang, f in counts.items():
        cuts = {
            p: min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            for p, a in f.items() if len(p) > 1 and a >= least
        }
        inner = {q for p in cuts if len(p) == 3 for q in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[q]}
        best = sorted((p for p in cuts if p not in inner), key=lambda p: (-cuts[p][0], -f[p], " ".join(p).encode()))
        out |= {(lang, i, " ".join(p), f[p], cuts[p][2], cuts[p][3], total[lang], cuts[p][0]) for i, p in enumerate(best[:top], 1)}
    return out


def test_phrases(spark):
    rng = random.Random(4)
    words = ["New", "york", "new", "é", "a", "b", "c", "d\x00", "ß"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ". ", "\n", " "]) for _ in range(rng.randrange(90)))
    rows = [(text(), rng.choice(["en", "en", "de", None, "und"]), i) for i in range(80)]
    rows += [rows[0]] * 12 + [(None, "en", 1), ("", "fr", 1), (" .\n", None, 1), ("x" * 100_000 + " y", "en", 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, score int").repartition(3)
    for top in (7, 2000):
        found = phrases.mine_phrases(docs, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert {tuple(r) for r in found.collect()} == plain_phrases(rows, 10, top)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_dense_tiles_count_as_sorting_does():
    rng = np.random.default_rng(1)
    units, words = (np.unique(rng.integers(1, 1 << 62, 700, dtype=np.uint64)) for _ in range(2))
    pairs = np.stack([rng.choice(units, 400_000), rng.choice(words, 400_000)])
    tiles: dict = {}
    loose = phrases._tiled(pairs, tiles, (units[:600], words[:600]))
    assert list(tiles) == [0] and 0 < loose.num_rows
    dense = {(int(units[c // phrases.SIDE]), int(words[c % phrases.SIDE])): int(tiles[0][c]) for c in np.flatnonzero(tiles[0])}
    assert dense | {(r["left"], r["right"]): r["n"] for r in loose.to_pylist()} == Counter(zip(*pairs.tolist()))


def plain_negatives(rows: list[tuple]) -> Counter:
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = Counter()
    for i in {i for i, *_ in usable if i % 10 == 0}:
        _, label, own = min(r for r in usable if r[0] == i)
        best = lambda rows: sorted(((score(own, v), j) for j, _, v in rows), key=lambda r: (-r[0], r[1]))
        for p, positive in best(r for r in usable if r[1] == label and r[0] != i)[:5]:
            fits = [r for r in best(r for r in usable if r[1] != label and r[0] != i) if 30 * p <= 100 * r[0] <= 90 * p]
            out.update((i, positive, rank, j, p, n) for rank, (n, j) in enumerate(fits[:10], 1))
    return out


def test_hard_negatives(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 1, (6, 8))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(0, 0.6, 8)).tolist()) for i in range(1, 1500)]
    rows += [(2000 + i, i % 2, rows[9][2]) for i in range(40)]  # many equal scores
    rows += [(3000, 1, None), (3001, None, rows[0][2]), (3010, 1, [math.nan] * 8), (3020, 1, [None] * 8), (3030, 2, [math.inf] * 8)]
    rows += [(3040, 1, [0.0] * 8), (3050, 2, [0.5, -0.25]), rows[19], (30, 0, rows[5][2]), (None, 1, rows[5][2])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "id bigint, label int, vector array<double>, anchor string").repartition(5)
    found = negatives.mine_hard_negatives(df, F.col("id") % 10 == 0)
    assert Counter(tuple(r) for r in found.collect()) == plain_negatives(rows)
    assert negatives.mine_hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0
    assert negatives.mine_hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_walks_stop_early():
    rng = np.random.default_rng(3)
    rows = np.floor(256 * rng.normal(0, 1, (20_000, 3)))
    ids, labels = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    members = negatives.Members(ids[:50], labels[:50], rows[:50])
    search = negatives.Search(members, np.arange(50), np.full(50, True), np.full(50, -np.inf), np.full(50, np.inf), 5)
    scored, whole = [], negatives.scores
    best = negatives.Best(search)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(negatives, "scores", lambda a, b: scored.append(len(a) * len(b)) or whole(a, b))
        negatives.walk(search, ids, labels, rows, best)
    assert sum(scored) < 50 * len(rows)
    slot, score, _ = np.concatenate(best.rows, axis=1)
    exact = rows[:50] @ rows.T
    np.fill_diagonal(exact, -np.inf)
    assert [sorted(score[slot == i].tolist()) for i in range(50)] == np.sort(exact)[:, -5:].astype(int).tolist()


@pytest.fixture(scope="module")
def tongues() -> dict[str, list[str]]:
    """Words of three made-up languages; two share their letters."""
    rng = random.Random(6)
    parts = {"xa": ["ta", "ri", "mo", "shen"], "xb": ["at", "ir", "om", "nesh"], "xc": ["же", "ра", "ли"]}
    return {lang: ["".join(rng.choice(p) for _ in range(rng.randint(1, 4))) for _ in range(200)] for lang, p in parts.items()}


def test_languages_on_texts_not_learned(spark, tongues):
    rng = random.Random(7)
    text = lambda lang, n: " ".join(rng.choice(tongues[lang]) for _ in range(n)).upper()
    rows = [(text(lang, rng.randint(3, 60)), lang) for lang in tongues for _ in range(150)] + [(None, "xa"), ("12 !", "xb"), ("taxi", None), ("", None)]
    models = languages.train(spark.createDataFrame(rows, "text string, lang string").repartition(3))
    assert models.langs == ["xa", "xb", "xc"]
    new = [(text(lang, 12), lang) for lang in tongues for _ in range(50)]
    odd = [(None, "und"), ("", "und"), ("42 +-\n", "und"), (text("xa", 60_000), "xa"), ("qqq" * 20, None)]
    found = languages.identify(spark.createDataFrame(new + odd, "text string, lang string"), models).collect()
    assert all(r.language.lang == r.lang for r in found if r.lang) and all(0 <= r.language.score <= 1 for r in found)
    assert not found[-1].language.known and sum(r.language.known for r in found[:150]) > 120


def test_rare_grams_count_whatever_tasks_hold(spark, tongues, monkeypatch):
    rng = random.Random(8)
    text = lambda lang, n: " ".join(rng.choice(tongues[lang]) for _ in range(n))
    learned = spark.createDataFrame([(text(lang, 20), lang) for lang in tongues for _ in range(60)], "text string, lang string")
    new = [(i, text(lang, 8)) for i, lang in enumerate([*tongues] * 10)] + [(90, None), (91, "4"), (92, "qqq ta"), (92, "Ta ta")]
    docs = spark.createDataFrame(new, "id int, text string")
    found = []
    for held in (300_000, 30):
        monkeypatch.setattr(languages, "MODEL_GRAMS", held)
        models = languages.train(learned)
        assert len(models.keys) <= held
        rows = languages.identify(docs, models).orderBy("id", "text").collect()
        found.append([(r.id, r.text, r.language.lang, r.language.known, r.language.score, r.language.bits or 0) for r in rows])
    for whole, joined in zip(*found, strict=True):
        assert whole[:4] == joined[:4]
        assert whole[4:] == pytest.approx(joined[4:], rel=1e-6)


def test_chances_of_all_next_symbols_add_up_to_one(spark, tongues):
    docs = spark.createDataFrame([(" ".join(tongues["xa"]), "xa")] * 1 + [(w, "xa") for w in tongues["xa"]], "text string, lang string")
    models = languages.train(docs)
    letters = sorted(set("".join(tongues["xa"])))
    needed = lambda word: float(models.bits(languages.pa.array([word]))[0, 0]) * (len(word) + 1)
    end = lambda word: needed(word) - before(word)

    def before(word: str) -> float:
        """The bits of a word without those of its end."""
        spelt = languages.spell(languages.pa.array([word]))
        spelt = languages.Spelt(spelt.symbols[:-1], np.array([0, len(word) + 1]), spelt.word, spelt.text)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(languages, "spell", lambda texts: spelt)
            return float(models.bits(languages.pa.array([word]))[0, 0]) * len(word)

    for word in ["t", "ta", "tari", "she"]:
        chances = [2 ** -(before(word + c) - before(word)) for c in letters] + [2 ** -end(word)]
        # What is missing is left for symbols never seen.
        assert 0.95 < sum(chances) <= 1.0001


def test_nothing_to_learn(spark):
    for rows in ([], [("abc", None), (None, "en")], [("123", "en")]):
        models = languages.train(spark.createDataFrame(rows, "text string, lang string"))
        found = languages.identify(spark.createDataFrame([("abc",), (None,)], "text string"), models).collect()
        assert found[1].language.lang == "und" and 0 <= found[0].language.score <= 1
