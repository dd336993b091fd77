"""Benchmark passages in documents against a plain Python search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(CAPITALS))


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(40)}" for _ in range(draw.choice([3, 9, 10, 11, 30]))) for _ in range(40)]
    texts += [texts[0], texts[5] + " more", None, "", "...", "Über den Fluss", "single"]
    return list(enumerate(texts)) + [(3, texts[3]), (None, "one item lacks its number")]


@pytest.fixture(scope="module")
def rows(items) -> list[tuple]:
    draw = random.Random(4)
    texts = [None, "", "?!", "ÜBER den Fluss", "über DEN fluss!", "a single word", "one ITEM, lacks its-number; it seems", "w1 " * 20_000]
    for _ in range(150):
        parts = []
        for _ in range(draw.randint(1, 4)):
            words = _words(draw.choice(items)[1]) or ["é"]
            a = draw.randrange(len(words))
            parts += words[a:a + draw.choice([5, 10, 12, 40])] + [f"z{draw.randrange(9)}"] * draw.randint(0, 2)
        texts.append("".join(w + draw.choice([" ", ", ", "\n", " — ", ". "]) for w in parts))
    return [(i, t, 7, "h") for i, t in enumerate(texts)] + [(9, texts[9], 7, "h")]


def _expected(text: str | None, items: list[tuple]) -> tuple[int, set[int], list[str]]:
    words, hit, found = _words(text), set(), set()
    for number, item in items:
        own = _words(item)
        width = min(10, len(own))
        windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i:i + width]) in windows:
                hit.update(range(i, i + width))
                found.add("" if number is None else str(number))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("piece_bytes", [1 << 24, 400])
def test_overlaps_equal_a_plain_search(spark, items, rows, monkeypatch, piece_bytes):
    monkeypatch.setattr(benchmark_overlap, "PIECE_BYTES", piece_bytes)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit long, hits string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap.find_overlaps(docs, benchmark)
    assert found.columns == ["doc_id", "text", "n_hit", "hits", "n_words", "_n_hit", "_hits", "items"]
    result = found.collect()
    assert len(result) == len(rows)
    for r in result:
        n, hit, names = _expected(r.text, items)
        assert (r.n_words, r["_n_hit"], r["items"]) == (n, len(hit), names)
        assert {w for h in r["_hits"] for w in range(h.word, h.end_word)} == hit
        for h in r["_hits"]:
            assert _words(r.text[h.start:h.stop]) == _words(r.text)[h.word:h.end_word]

    cut = {r.doc_id: r.text for r in benchmark_overlap.remove_overlaps(docs, benchmark).collect()}
    whole = benchmark_overlap.remove_overlaps(docs, benchmark, whole_documents=True)
    assert whole.columns == docs.columns
    assert {r.doc_id for r in whole.collect()} == {i for i, t, *_ in rows if not _expected(t, items)[1]}
    for i, text, *_ in rows:
        hit = _expected(text, items)[1]
        assert _words(cut[i]) == [w for j, w in enumerate(_words(text)) if j not in hit]
        assert hit or cut[i] == text


def test_empty_tables(spark, items, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit long, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_overlap.find_overlaps(docs.limit(0), benchmark).count() == 0
    assert benchmark_overlap.find_overlaps(docs, benchmark.limit(0)).where("_n_hit > 0").count() == 0
