"""The text operators against plain computations, over small rows that the tests build."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from claimsmith.llm import archives, components, decontamination, embeddings, lines, main_text, near_documents, passages, repeats, staging, substrings, tokens, toxicity

SCHEMA = "doc_id bigint, text string, row_id string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: shared passages, copies, near copies, odd and empty texts, repeated and missing ids."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choice(words) + ("\n" if rng.random() < 0.05 else "") for _ in range(n))
    shared, out = prose(70), []
    for i in range(40):
        out.append(prose(rng.choice([3, 30, 120])) + (f" {shared} " if i % 4 == 0 else "") + prose(rng.choice([4, 60])))
    near = out[6].split(" ")
    near[len(near) // 2] = "changed"
    out += [out[5], out[5], " ".join(near), "x " * 300, "one line of seven plain words here\n" * 3, "", None, " \n\t ", "é" * 500]
    return [(i, t, "clash") for i, t in enumerate(out)] + [(3, out[5], "clash"), (None, out[5], "clash"), (3, out[3], "clash")]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


def test_tokens_equal_the_library_and_decode(spark):
    import os

    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    rows = ["", " ", "  a  b ", "a\tb\r\n", "<s> </s>", "x\x00y", "한국 𝒳", "▁", " " * 37, "ab" * 300, "12345", None]
    rows += ["".join(rng.choice("ab \n=aeiou-_.,;01é中▁then") for _ in range(rng.randrange(60))) for _ in range(500)]
    pieces = tokens.Pieces(tokens.read_model(path))
    docs = spark.createDataFrame([(t, "clash", i) for i, t in enumerate(rows)], "text string, decoded string, n long")
    for df in (tokens.decode(tokens.encode(docs, pieces), pieces), tokens.encode(docs, pieces, decoded="decoded")):
        assert sorted(df.columns) == ["decoded", "n", "text", "token_ids"] and df.count() == len(rows)
        for r in df.collect():
            expected = library.encode(r.text or "")
            assert (r.text, r.token_ids, r.decoded) == (rows[r.n], expected, library.decode(expected))
    assert tokens.encode(docs.limit(0), pieces, decoded="decoded").count() == 0


def test_benchmark_passages(spark, docs, texts):
    items = [(1, texts[0][1][40:400]), (2, "w0é"), (3, texts[4][1].upper()), (4, None), (5, "!!"), (1, "zz zz")]
    # Items shorter than a window, of 2 to 12 words; the last one ends the benchmark.
    items += [(10 + n, " ".join(split(texts[8][1])[5 * n : 6 * n])) for n in range(2, 13)]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        own = word.findall(lower(text or ""))
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(str(item))
    expected = Counter()
    for _, text, _ in texts:
        own = word.findall(lower(text or ""))
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if names := windows.get(tuple(own[i : i + n])):
                    found |= names
                    hit.update(range(i, i + n))
        expected[len(own), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block_bytes in (1 << 20, 400):
        rows = decontamination.find_benchmark_passages(docs, benchmark, block_bytes=block_bytes).collect()
        assert Counter((r.found.n_words, sum(s["stop"] - s["first"] for s in r.found.spans), tuple(r.found["items"])) for r in rows) == expected


def test_repeated_passages(docs, texts):
    first = {}
    for i, text, _ in texts:
        own = split(text)
        for at in range(len(own) - 49 if i is not None else 0):
            key = tuple(own[at : at + 50])
            first[key] = min(i, first.get(key, i))
    expected = Counter()
    for i, text, _ in texts:
        own, gone = split(text), set()
        for at in range(len(own) - 49 if i is not None else 0):
            if first[tuple(own[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        expected[i, " ".join(w for at, w in enumerate(own) if at not in gone), len(gone)] += 1
    rows = passages.remove_repeated_passages(docs, sketch_bits=16)
    assert rows.columns == [*docs.columns, "kept"]
    assert Counter((r.doc_id, r.kept.text, r.kept.n_removed) for r in rows.collect()) == expected


def test_repeated_substrings(docs, texts):
    data = [(t or "").encode() for _, t, _ in texts]
    counts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = Counter()
    for d in data:
        gone = set()
        for i in range(len(d) - 199):
            if counts[d[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        expected[bytes(b for i, b in enumerate(d) if i not in gone), len(gone)] += 1
    rows = substrings.remove_repeated_substrings(docs).collect()
    assert Counter((bytes(r.kept.data), r.kept.n_removed) for r in rows) == expected


def test_windows_of_a_hot_passage_are_dealt_once(spark, monkeypatch):
    """Made-up documents that share a footer between texts of their own, compared in one share and in many."""
    rng = random.Random(12)
    footer = " ".join(f"f{i}" for i in range(60))
    own = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(60))
    docs = spark.createDataFrame([(i, f"{own()} {footer[i % 5 * 3:]} {own()}") for i in range(50)], "doc_id bigint, text string").cache()
    results = []
    for contexts in (repeats.CONTEXTS, 3):
        monkeypatch.setattr(repeats, "CONTEXTS", contexts)
        results.append((
            sorted((r.doc_id, r.kept.text) for r in passages.remove_repeated_passages(docs).collect()),
            sorted((r.doc_id, bytes(r.kept.data)) for r in substrings.remove_repeated_substrings(docs).collect()),
        ))
    assert results[0] == results[1]


def test_repeated_lines(docs, texts):
    rows = lines.remove_repeated_lines(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    seen = []
    for r in sorted(rows, key=lambda r: r.doc_id):
        kept = []
        for line in [] if r.text is None else r.text.split("\n"):
            own = set(split(lower(line)))
            if not own or not any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        assert r.kept.text == (None if r.text is None else "\n".join(kept))


def test_benchmark_items_without_an_id_are_found_but_not_named(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four"), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([(None, "one two"), ("b", "two three"), (None, "four")], "item_id string, text string")
    found = {r.doc_id: r.found for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert {i: (f.n_words, [tuple(s) for s in f.spans], f["items"]) for i, f in found.items()} == {
        1: (3, [(0, 3)], ["b"]), 2: (1, [(0, 1)], []), 3: (0, [], [])
    }


def test_benchmark_passages_beside_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([("one two three", 1, 2)], "text string, found int, found_0 int")
    items = spark.createDataFrame([("a", "one two"), ("b", "three")], "item_id string, text string")
    for block_bytes in (1 << 20, 1):
        row = decontamination.find_benchmark_passages(docs, items, block_bytes=block_bytes)
        assert sorted(row.columns) == ["found", "found_0", "text"]
        assert [(r.found_0, r.found["items"]) for r in row.collect()] == [(2, ["a", "b"])]


def test_repeated_short_lines(spark):
    rows = [(1, "All rights reserved.\n\n한국어문장입니다\nfour plain words here\none two three"), (2, "한국어문장입니다\n\nall  rights reserved.\nfour plain words here too\none two four\nx x x"), (3, "x\n")]
    got = {r.doc_id: r.kept.text for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\none two four\nx x x", 3: ""}


def test_lines_near_the_limit(spark):
    """Made-up lines of 4 to 300 words, each changed by about as much as similar lines may differ."""
    rng = random.Random(8)
    rows = []
    for i in range(60):
        line = [f"v{rng.randrange(3000)}" for _ in range(rng.choice([4, 6, 9, 12, 40, 90, 300]))]
        for _ in range(6):
            changed = [w if rng.random() > 0.08 else f"v{rng.randrange(3000)}" for w in line]
            rows.append((len(rows), " ".join(changed[: len(changed) - rng.randrange(len(changed) // 9 + 1)])))
    rng.shuffle(rows)
    got = {r.doc_id: r.kept.n_removed for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string").repartition(4)).collect()}
    seen = []
    for i, text in sorted(rows):
        own = set(text.split())
        assert got[i] == any(100 * len(own & s) >= 80 * len(own | s) for s in seen), i
        seen.append(own)
    assert 50 < sum(got.values()) < 310


def test_a_line_proposes_further_partners_at_once(monkeypatch):
    """Made-up index rows of one word: the parities of all lines differ in two cells, so that any two may be similar."""
    odd = pa.array([0b0011, 0b0101, 0b1001])
    same = {c: pa.array([v] * 3) for c, v in {"word": 7, "n": 10, "at": 0, "odd_1": 0}.items()}
    rows = pa.table({"key": pa.array([1, 2, 3]), "odd_0": odd} | same)
    proposed = lambda: sorted(tuple(r.values()) for r in lines._partners(rows, 80, None).to_pylist())
    assert proposed() == [(2, 1, False), (3, 1, False), (3, 2, False)]
    monkeypatch.setattr(lines, "TRIES", 1)
    assert proposed() == [(2, 1, False), (3, 2, True)]


@pytest.mark.parametrize("tries", [1, 2])
def test_lines_whose_first_partners_fail_are_looked_at_again(spark, monkeypatch, tries):
    """Made-up long lines of one family, of which most pairs differ by slightly too many words."""
    monkeypatch.setattr(lines, "TRIES", tries)
    rng = random.Random(3)
    base = [f"b{i}" for i in range(200)]
    rows = [(i, " ".join(w if rng.random() > 0.058 else f"c{rng.randrange(10**6)}" for w in base)) for i in range(60)]
    got = {r.doc_id: r.kept.n_removed for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    sets = [set(t.split()) for _, t in rows]
    expected = {i: int(any(100 * len(own & s) >= 80 * len(own | s) for s in sets[:i])) for i, own in enumerate(sets)}
    assert got == expected and 0 < sum(expected.values()) < 59


def test_near_duplicate_groups(docs, texts):
    sets = []
    for _, text, _ in texts:
        own = split(lower(text or ""))
        sets.append({tuple(own[i : i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    expected = Counter((t[0], len(s), least[g] if s else t[0]) for t, s, g in zip(texts, sets, group))
    assert Counter(map(tuple, near_documents.near_duplicate_groups(docs).collect())) == expected


def test_texts_chained_by_shared_passages_are_split(spark, monkeypatch):
    """Each text shares a passage with the next, so all are one cluster, but only the copies are similar."""
    monkeypatch.setattr(near_documents, "BLOCK", 10)
    found, split = [], near_documents._split_large
    monkeypatch.setattr(near_documents, "_split_large", lambda *args: found.append((args[0], split(*args))) or found[0][1])
    passages = [" ".join(f"p{i}w{j}" for j in range(30)) for i in range(61)]
    texts = [f"{passages[i]} {passages[i + 1]}" for i in range(60)]
    texts += [f"{texts[i]} more" for i in range(0, 60, 6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.component_id for r in near_documents.near_duplicate_groups(docs).collect()}
    assert got == {i: i if i < 60 else (i - 60) * 6 for i in range(70)}
    before, after = ([r["count"] for r in rows.groupBy("component").count().collect()] for rows in found[0])
    assert max(before) > 50 and sorted(after) == [2] * 10


def test_no_similar_set_is_ruled_out():
    rng = np.random.default_rng(5)
    sets = []
    for n in [1, 5, 30, 31, 35, 64, 70, 500, 520, 900] * 12:
        own = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        sets += [np.unique(own), np.unique(np.append(own[: n - n // 10], rng.integers(0, 1 << 63, n // 11, dtype=np.uint64)))]
        sets.append(np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)))
    values, offsets = np.concatenate(sets), np.cumsum([0, *map(len, sets)])
    found = near_documents.with_possible_partner(np.diff(offsets), near_documents.odd_cells(values, offsets), 80)
    whole = [set(s.tolist()) for s in sets]
    similar = [any(i != j and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(whole)) for i, a in enumerate(whole)]
    assert found[similar].all() and sum(similar) > 200 and found.sum() < len(sets) - 80


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    near = base[:150] + rng.normal(size=(150, 16)) * 0.12
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), base[0].tolist()]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id bigint, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    group = components.least_reachable(len(unit), *np.nonzero(linked))
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(rows).collect()}
    n = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.97 * linked.sum() <= n <= linked.sum()
    assert np.mean([got[i].component_id == g for i, g in enumerate(group)]) > 0.97
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(vectors), len(got)))


def test_archives_round_trip(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 900_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n" if i else None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    index = archives.write_archives(archives.first_copies(pages))
    records = {r.page_id: r for r in archives.read_records(index).collect()}
    assert {i: r.refers_to for i, r in records.items()} == {0: None, 1: None, 2: 1, 3: 0, 4: None, 5: 0}
    for i, h in enumerate(html):
        full = records[i if records[i].refers_to is None else records[i].refers_to]
        assert bytes(full.payload) == (h or "").encode() and records[i].payload_digest == archives.digest((h or "").encode())


def test_main_text_without_template(spark):
    # Made-up pages of one site: the plain div is only known as template by its repetition.
    page = '<body><nav>menu</nav><div>Our site, since 1999</div><article><h1>T {0}</h1><p>Text&amp;  {0}<br>more<p>last {0}</article><div class="user-comments">no</div>'
    rows = [(i, f"http://s.example/{i}", page.format(i)) for i in range(12)] + [(12, None, None), (13, "x", "<p>a<script>'</p>'</script>b")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"T {i}\nText& {i} more\nlast {i}" for i in range(12)} | {12: "", 13: "ab"}


def test_main_text_keeps_articles(spark):
    # Made-up pages: the same article on many of them, in wrappers whose names speak of other parts.
    article = '<article class="post !p-0 w-1/2" id="post-7"><header><h1>Title</h1></header><p>Same text<div class="share">no</div></article>'
    page = f'<form><div class="has-sidebar"><div class="wide">{article}</div><div class="sidebar">no</div></div></form><div>Our site, since 1999</div>'
    rows = [(i, f"http://s.example/{i}", page) for i in range(40)] + [(40, "http://t.example/", page.replace("article", "main"))]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: "Title\nSame text" for i in range(40)} | {40: "Title\nSame text\nOur site, since 1999"}


@pytest.mark.parametrize(
    "page, text",
    [
        # Made-up pages.  Comments and teasers are often articles themselves.
        ('<article class="post"><p>Short</article><div id="comments"><article class="comment-body">A much longer comment</article></div>', "Short"),
        ("<aside><article>A teaser of many words</article></aside><form><article>Text</article></form>", "Text"),
        ("<main><article>One</article><article>Two</article><ul><li class='teaser'><article>Three</article></ul></main>", "One\nTwo"),
        # Names that only hold such a word are no reason to drop a part.
        ('<main><p class="share-price">Up 3%</p><div id="widget-theory">Proof</div><div class="share-buttons">no</div></main>', "Up 3%\nProof"),
        # Inline adverts go, with all within them, and leave the sentence whole.
        ('<p>Read <span class="ad">Buy <span>now</span> or never</span> on <a class="link" href="/ad">here</a></p>', "Read on here"),
        ('<p>One <span class="ad">never closed<p>Two', "One\nTwo"),
        ("a < b <p>c <!-- </p> --> d<p ", "a < b\nc d<p"),
        ('<p title=">">a</p><p title="x>b</p>', "a\nb"),
    ],
)
def test_main_text_of_odd_pages(page, text):
    assert main_text.main_text(page) == text


def test_main_text_keeps_the_text_of_deep_and_broken_pages():
    n = 50_000
    assert main_text.main_text("<div>text" * n) == "\n".join(["text"] * n)
    assert main_text.main_text("<div></x>" * n + "end") == "end"
    assert len(main_text.main_text("<p " * n)) == 3 * n - 1
    assert main_text.main_text("<div>" * 300 + "<nav>menu</nav>text") == "text"


def test_template_branches_of_changing_names(spark):
    # Made-up pages: each has a class of its own, so only branches that many pages show are worth a row.
    page = '<div class="post-{0}"><p>Own text {0}</div><div class="about">Our site, since 1999</div>'
    rows = spark.createDataFrame([(page.format(i), "s.example") for i in range(60)], "html string, host string")
    assert main_text.template_branches(rows).collect() == [("s.example", "/div.about")]


def test_toxicity_scores_take_little_memory():
    """A worker scans a few hundred KB of text at once, however many rows come together."""
    model = toxicity.ToxicityModel()
    model.trained = True
    texts = pa.array(["made up words for a long text " * 70] * 3000)
    tracemalloc.start()
    try:
        model.score(texts)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_long_texts_reach_workers_in_small_batches(spark):
    staging.ship_package(spark)
    texts = spark.range(5000, numPartitions=1).selectExpr("repeat('x', 4000) text")
    sizes = texts.mapInArrow(lambda parts: (pa.record_batch({"n": [p.nbytes]}) for p in parts), "n bigint")
    assert max(r.n for r in sizes.collect()) < 8e6


def test_toxicity_on_unseen_spellings():
    rng = random.Random(5)
    # Made-up labelled texts: toxic ones hold an invented insult in one of many endings.
    word = lambda: "".join(rng.choice(["ba", "ke", "lo", "mi", "tu"]) for _ in range(3))
    text = lambda toxic, ends: " ".join([word() for _ in range(60)] + [f"grumpf{rng.choice(ends)}" for _ in range(4 * toxic)])
    labels = np.array([i % 5 == 0 for i in range(600)], int)
    model = toxicity.ToxicityModel().fit(pa.array([text(y, ["", "er", "ig"]) for y in labels]), labels)
    held = np.array([i % 2 for i in range(100)], bool)
    known, unseen = (model.score(pa.array([text(y, ends) for y in held])) for ends in (["", "er", "ig"], ["ling", "ax"]))
    assert ((known >= 0.3) == held).mean() > 0.95
    assert unseen[held].min() > unseen[~held].max()
    assert ((0 <= (odd := model.score(pa.array([None, "", "!?"])))) & (odd <= 1)).all()


def test_components(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1100)]
    least = components.least_reachable(1101, *np.array(edges).T)
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: int(least[i]) for i in {x for a, b in edges if a != b for x in (a, b)}}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for f in (passages.remove_repeated_passages, substrings.remove_repeated_substrings, lines.remove_repeated_lines, near_documents.near_duplicate_groups):
        assert f(docs).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    assert toxicity.score(docs, toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, None)], [(i, 1) for i in range(40)]])
def test_toxicity_stage_keeps_all_without_usable_labels(spark, docs, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
