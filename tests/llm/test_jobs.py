"""The corpus jobs over small tables, digests included, against plain computations."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from claimsmith.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def components(n: int, linked) -> list[int]:
    """The least number that each of ``n`` numbers reaches over links."""
    least = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if c == old else c for c in least]
    return least


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: own prose, a passage that many share, copies, near copies, repeated lines and odd texts."""
    rng = random.Random(21)
    vocabulary = ["".join(rng.choice("abcdeéß中KL") for _ in range(5)) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = prose(80)
    out = [f"{prose(40)}\n{shared if i % 3 == 0 else prose(50)}\nAll rights reserved.\n{prose(30)}" for i in range(30)]
    return [*out, out[4], out[4].replace(" ", "  ", 3), out[7] + " one more", "", None, "  \n", "Word", shared * 20, "ab" * 700]


@pytest.fixture(scope="module")
def vectors() -> list[list[float] | None]:
    rng = np.random.default_rng(4)
    base = rng.normal(size=(250, 16))
    base[200:] = base[:50] + rng.normal(size=(50, 16)) * 0.05
    return [*base.astype(np.float32).tolist(), None, [0.0] * 16, [float("nan")] * 16]


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    """Made-up pages, with a repeated row and an id that was stored again with other content."""
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "<p>é</p>", "<p>one</p>"]
    return [*((i, f"http://h/{i}", h) for i, h in enumerate(html)), (0, "http://h/0", "<p>one</p>"), (0, "http://h/0", "<p>two</p>"), (None, None, "<p>é</p>")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, vectors, pages) -> str:
    path = tmp_path_factory.mktemp("corpus")
    items = [("b1", " ".join(WORD.findall(texts[0])[45:75])), ("b2", "Word"), (None, texts[1]), ("b3", None)]
    tables = {
        "documents": ([(i, t, "xx", "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string"),
        "labels": ([(i, int(i % 3 == 0)) for i in range(30)], "doc_id bigint, toxic int"),
        "benchmark": (items, "item_id string, text string"),
        "embeddings": ([(i, i % 10, v) for i, v in enumerate(vectors)], "vec_id bigint, label int, embedding array<float>"),
        "pages": (pages, "page_id bigint, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def by_id(df) -> dict[int, tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_token_round_trip(spark, folder, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [library.encode(t or "") for t in texts]
    expected = {i: (len(t), sha(",".join(map(str, t))), sha(library.decode(t) if t else "")) for i, t in enumerate(ids)}
    assert by_id(jobs.token_round_trip(spark, folder)) == expected


def test_toxicity_scores(spark, folder, texts):
    got = by_id(jobs.toxicity_scores(spark, folder))
    assert sorted(got) == list(range(len(texts)))
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1 and predicted == (score >= 0.3)


def test_page_archives(spark, folder, pages):
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = min(i for i, _, h in pages if (h or "") == (html or "") and i is not None)
        first = first if page_id is not None and first < page_id else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, "response" if first is None else "revisit", first))
    assert sorted(map(repr, map(tuple, jobs.page_archives(spark, folder).collect()))) == sorted(map(repr, expected))


def test_benchmark_contamination(spark, folder, texts):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall(lower(text or ""))
    items = {r.item_id: split(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    expected = {}
    for i, text in enumerate(texts):
        own, hit, names = split(text), set(), set()
        for name, item in items.items():
            n = min(13, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            at = [k for k in range(len(own) - n + 1) if tuple(own[k : k + n]) in windows]
            hit.update(k + d for k in at for d in range(n))
            names |= {name} if at and name else set()
        expected[i] = (len(own), len(hit), len(names), sha(",".join(sorted(names))), bool(hit) and 20 * len(hit) >= len(own))
    assert by_id(jobs.benchmark_contamination(spark, folder)) == expected


def test_substring_removal(spark, folder, texts):
    data, starts = [(t or "").encode() for t in texts], {}
    for d in data:
        for k in range(len(d) - 199):
            starts[d[k : k + 200]] = starts.get(d[k : k + 200], 0) + 1
    expected = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 199):
            if starts[d[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum())
        expected[i] = (len(d), int(gone.sum()), spans, sha(bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])))
    assert by_id(jobs.substring_removal(spark, folder)) == expected


def test_passage_removal(spark, folder, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = WORD.findall(text or "")
        windows = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        gone = {k + d for k, w in enumerate(windows) if w in seen for d in range(50)}
        seen.update(windows)
        expected[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    assert by_id(jobs.passage_removal(spark, folder)) == expected


def test_line_removal(spark, folder, texts):
    seen, expected = [], {}
    for i, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept = []
        for line in lines:
            own = set(WORD.findall(lower(line)))
            if not own or not any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                kept.append(line)
            seen += [own] if own else []
        expected[i] = (len(lines) - len(kept), None if text is None else sha("\n".join(kept)))
    assert {i: r[1:] for i, r in by_id(jobs.line_removal(spark, folder)).items()} == expected


def test_near_documents(spark, folder, texts):
    words = [WORD.findall(lower(t or "")) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    least = components(len(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    assert by_id(jobs.near_documents(spark, folder)) == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least))}


def test_near_vectors(spark, folder, vectors):
    full = np.array([v or [0.0] * 16 for v in vectors])
    size = np.linalg.norm(full, axis=1)
    cosine = np.nan_to_num(full / np.where(size > 0, size, 1)[:, None])
    linked = cosine @ cosine.T >= 0.95
    least = components(len(full), lambda i, j: linked[i, j])
    got = by_id(jobs.near_vectors(spark, folder))
    expected = {i: (int(linked[i].sum() - linked[i, i]), c, i == c) for i, c in enumerate(least)}
    # Links are found with a stated probability, and none is made up.
    assert sorted(got) == sorted(expected) and np.mean([got[i] == e for i, e in expected.items()]) > 0.97
    assert all(got[i][0] <= e[0] for i, e in expected.items())


def test_page_main_text(spark, folder, pages):
    got = [tuple(r) for r in jobs.page_main_text(spark, folder).collect()]
    expected = [(i, url, text := re.sub("<[^>]*>", "", html or ""), len(text)) for i, url, html in pages]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_document_languages(spark, folder, texts):
    got = by_id(jobs.document_languages(spark, folder))
    assert {i: r[1] for i, r in got.items()} == {i: "xx" if re.search(r"[^\W\d_]", t or "") else "und" for i, t in enumerate(texts)}
