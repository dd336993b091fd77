"""Operators on documents against plain Python over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tessera.llm import byte_pairs, exact_dedup, jaccard_join, mixing, ngram_model, quality, sharding

SCHEMA = "doc_id long, text string, source string, quality string, marks string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _family(draw: random.Random, size: int, copies: int, edits: int) -> list[str]:
    """Copies of one text with some words changed."""
    base = [f"w{draw.randrange(2000)}" for _ in range(size)]
    out = []
    for _ in range(copies):
        words = list(base)
        for _ in range(draw.randint(0, edits)):
            words[draw.randrange(size)] = f"x{draw.randrange(2000)}"
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, blank, missing and very long texts, repeated rows; columns named like internal ones."""
    draw = random.Random(5)
    texts = [None, "", " \n ", "One two", "one  two", "A b\tc", "a b c", "same text here"] + ["same text here"] * 30
    texts += _family(draw, 60, 40, 6) + _family(draw, 300, 20, 40) + _family(draw, 9, 6, 1)
    texts += ["long " * 30_000 + "end", "#### |||| " * 60, "The cat and the dog of it in a " * 20]
    out = [(i, t, draw.choice(["s1", "s1", "s1", "s2", None]), "q", "m") for i, t in enumerate(texts)]
    return out + [out[7], out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, rows, empty):
    same = defaultdict(list)
    for i, text, *_ in rows:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = Counter((i, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in same.items() for i in ids)
    found = exact_dedup.exact_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sorted(r.doc_id for r in found if r.kept) == sorted(min(ids) for ids in same.values())
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(min(i) for i in same.values())
    assert exact_dedup.exact_groups(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


def test_tokens_decode_to_the_text(docs, rows, empty):
    found = {r.doc_id: r for r in byte_pairs.encode_documents(docs).collect()}
    for i, text, *_ in rows:
        assert found[i].decoded == (text or "").encode() and len(found[i].token_ids) == 4 * found[i].n_tokens
    assert byte_pairs.encode_documents(empty).count() == 0


def test_long_texts_are_cut_where_the_pattern_cuts(monkeypatch):
    import os
    encoding, _ = byte_pairs._encoding(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)))
    monkeypatch.setattr(byte_pairs, "PIECE_CHARS", 20)
    monkeypatch.setattr(byte_pairs, "LONG_SPACE", 8)
    monkeypatch.setattr(byte_pairs, "_LONG_SPACES", re.compile(r"\s{8,}"))
    draw = random.Random(1)
    for _ in range(300):
        text = "".join(draw.choice(["a", " ", "  ", "\n", "b c", "1", "!", " " * 30, "'s", "é"]) for _ in range(300))
        assert byte_pairs.encode(text, encoding) == encoding.encode_ordinary(text)


def test_language_scores(docs, rows, empty):
    tokens = [(i, [w.lower() for w in WORD.findall(t or "")] + [None]) for i, t, *_ in rows]
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in tokens}
    counts = Counter(w for i, words in tokens if not held[i] for w in words)
    total = sum(counts.values())
    found = {r.doc_id: r for r in ngram_model.score_documents(docs).collect()}
    for i, words in tokens:
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    unseen = [found[i] for i, words in tokens if held[i]]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert ngram_model.score_documents(empty).count() == 0


def test_counts_do_not_depend_on_the_number_of_segments(docs, monkeypatch):
    few = {r.doc_id: tuple(r)[1:6] for r in ngram_model.score_documents(docs).collect()}
    monkeypatch.setattr(ngram_model, "SEGMENT_BYTES", 64)  # most segments then hold nothing of most texts
    assert {r.doc_id: tuple(r)[1:6] for r in ngram_model.score_documents(docs).collect()} == few


def test_rare_words_stay_known_in_a_large_corpus(spark):
    """What a text seen once adds to the model does not depend on how much else there is."""
    fill = spark.range(1000, 71000).selectExpr("id AS doc_id", "repeat('a ', 1200) AS text")
    once = spark.createDataFrame([(0, "rare pair"), (2, "pair rare")], "doc_id long, text string")
    found = {r.doc_id: r for r in ngram_model.score_documents(fill.unionAll(once)).where("doc_id < 1000").collect()}
    assert not found[0].held_out and not found[2].held_out and found[0].train_tokens > 2 ** 26
    total, ends = found[0].train_tokens, sum(zlib.crc32(str(i).encode()) % 7 != 2 for i in (0, 2, *range(1000, 71000)))

    def log_p(together: int, own: int, before: int) -> float:
        return math.log10((together + 1000 * (own - 0.75) / total) / (before + 1000))

    for r in found.values():
        assert r.score == pytest.approx(log_p(1, 2, ends) + log_p(1, 2, 2) + log_p(1, ends, 2))


def test_quality_rules(docs, rows, empty):
    found = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j in range(len(words) - 2) if seen[tuple(words[j:j + 3])] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert quality.keep_good(empty).count() == 0


def test_a_large_family_around_the_threshold(spark):
    """Many near copies of one text, each pair about as similar as the threshold asks, and rows without an id."""
    draw = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(700):
        words = list(base)
        for _ in range(draw.choice([2, 3, 4])):
            words[draw.randrange(150)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)]
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if root[a] != root[b] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id is not null")
    groups = defaultdict(list)
    for i, r in enumerate(root):
        if i % 50:
            groups[r].append(i)
    assert len(groups) > 1
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: min(own) for own in groups.values() for i in own}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_near_copies(docs, rows, empty, width, percent):
    sets = {}
    for i, text, *_ in rows:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j:j + width]) for j in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = sets[a] | sets[b]
            if both and 100 * len(sets[a] & sets[b]) >= percent * len(both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = jaccard_join.near_copies(docs, width=width, percent=percent).collect()
    assert Counter(tuple(r) for r in found) == Counter((i, len(sets[i]), root[i]) for i, *_ in rows)
    assert jaccard_join.near_copies(empty).count() == 0


def test_mixing(docs, rows, empty):
    exponent = mixing.choose_exponent([1000, 10, 1], max_repeats=4)
    w = mixing.weights([1000, 10, 1], exponent)
    assert (w[2] / 1) / (w[0] / 1000) == pytest.approx(4, rel=1e-6)
    even = mixing.choose_exponent([900, 100], entropy=0.6)
    assert -sum(x * math.log(x) for x in mixing.weights([900, 100], even)) == pytest.approx(0.6, abs=1e-6)
    order = mixing.mixture_order(docs, block_tokens=2000).collect()
    assert {r.doc_id for r in order} == {i for i, *_ in rows}  # without a budget nothing is left out
    places = defaultdict(list)
    for r in order:
        places[r.block].append(r.place)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())
    mixed = mixing.mixed_documents(docs, block_tokens=2000)
    assert mixed.columns == docs.columns
    # They lie in the order of the mixture, block by block.
    assert [r.doc_id for r in mixed.collect()] == [r.doc_id for r in sorted(order, key=lambda r: (r.block, r.place))]
    assert mixing.mixture_order(empty).count() == 0


def test_shards(docs, rows, empty):
    found = sharding.shard_documents(docs, shards=4).collect()
    slots, shard = defaultdict(list), {}
    for r in found:
        assert r.grown_shard in (r.shard, 4) and shard.setdefault(r.doc_id, r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty).count() == 0
