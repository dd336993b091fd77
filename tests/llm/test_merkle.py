"""Merkle paths against a plain Python tree, with groups of many sizes."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tessera.llm import merkle

SCHEMA = "id long, lang string, text string, tree string, place int"
FIELDS = ["id", "text", "lang"]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _path(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for nodes in levels[:-1]:
        begin = i - i % 8
        out.append(("".join(nodes[begin:i]), "".join(nodes[i + 1:begin + 8])))
        i //= 8
    return out


def _rows() -> list[tuple]:
    # One group needs two passes, others are a single row or end in a run of one; texts hold separators and NULLs.
    sizes = {"big": 1100, "nine": 9, "one": 1, None: 65, "": 8, "=": 3, "É": 2}
    rows, number = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            text = [None, "", "5:a", "Ä b", f"Text {number}"][i % 5]
            rows.append((number if i or lang != "nine" else None, lang, text, "x", 1))
            number += 1
    return rows


def test_paths_lead_to_the_root(spark):
    rows = _rows()
    found = merkle.merkle_paths(spark.createDataFrame(rows, SCHEMA).repartition(7), FIELDS, "id", "lang", ["id", "tree"])
    assert found.columns == ["id", "tree", "leaf", "subroot", "root", "path"]
    groups: dict = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [_levels([_hash(_framed(r[0]), _framed(r[2]), _framed(r[1])) for r in groups[k]]) for k in names]
    top = _levels([t[-1][0] for t in trees])
    expected = {groups[k][i][0]: (trees[a][0][i], trees[a][-1][0], top[-1][0], _path(trees[a], i) + _path(top, a))
                for a, k in enumerate(names) for i in range(len(groups[k]))}
    checked = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path")))
    result = {r.id: r for r in checked.collect()}
    assert len(result) == len(rows)
    for number, r in result.items():
        assert (r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) == expected[number]
        assert r.folded == r.root


def test_a_changed_row_misses_the_root(spark):
    df = spark.createDataFrame(_rows()[:100], SCHEMA)
    other = df.withColumn("other", merkle.row_digest([F.col("id"), F.concat("text", F.lit("!")), F.col("lang")]))
    found = merkle.merkle_paths(other, FIELDS, "id", "lang", ["other", "text"])
    wrong = found.where((merkle.fold(F.col("other"), F.col("path")) == F.col("root")) != F.col("text").isNull())
    assert wrong.count() == 0


def test_repeated_rows_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a", "x", "t", 0)] * 20, SCHEMA)
    found = merkle.merkle_paths(df, FIELDS, "id", "lang").withColumn("folded", merkle.fold(F.col("leaf"), F.col("path")))
    assert found.where("folded = root").count() == 20 and found.select("root").distinct().count() == 1
    assert merkle.merkle_paths(df.limit(0), FIELDS, "id", "lang").count() == 0
