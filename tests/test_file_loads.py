"""Loads of text files against plain Python readers, over whole tables and lines made up for the tests."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tessera.operators.business_file import parse_business_lines
from tessera.operators.trip_file import parse_trip_lines
from tessera.plans import file_loads
from tessera.sources.text import read_ratings

SPACE = " \t\r\n"
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def _business(line: str | None) -> tuple | None:
    try:
        found = json.loads((line or "").strip(SPACE))
    except ValueError:
        return None
    if not isinstance(found, dict) or not isinstance(found.get("business_id"), str):
        return None

    def typed(name: str, kind):
        return found[name] if isinstance(found.get(name), kind) else None
    return (*[typed(n, str) for n in ("business_id", "name", "full_address", "city", "state")], typed("categories", list),
            *[typed(n, (int, float)) for n in ("latitude", "longitude")])


def _trip(line: str | None) -> tuple | None:
    text = re.sub(r"\r$", "", line or "")
    fields, at = [], 0
    while at <= len(text):
        quoted = re.compile(r'"((?:[^"]|"(?!;|$))*)"(?=;|$)').match(text, at)
        end = quoted.end() if quoted else (text.find(";", at) if ";" in text[at:] else len(text))
        fields.append(quoted[1] if quoted else text[at:end])
        at = end + 1
    vendor, time, *_, = [*fields, *[""] * 9]
    point, fare, medallion = [*fields, *[""] * 9][5], [*fields, *[""] * 9][7], [*fields, *[""] * 9][8]
    try:
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", time[:19]):
            return None
        when = datetime.strptime(time[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    numbers = re.sub("[()]", "", point).split(",")
    if len(numbers) != 2 or not all(NUMBER.fullmatch(n.strip(" ")) for n in numbers):
        return None
    return vendor or None, medallion or None, when, *map(float, numbers), float(fare) if NUMBER.fullmatch(fare.strip(" ")) else None


@pytest.mark.parametrize("job,table,plain", [(file_loads.business_file_load, "business_lines", _business),
                                             (file_loads.trip_file_load, "trip_lines", _trip)], ids=["businesses", "trips"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_equal_a_plain_reader(spark, data_root, job, table, plain, folder):
    lines = {r["line_no"]: r["line"] for r in pq.read_table(f"{data_root}/{folder}/{table}.parquet").to_pylist()}
    expected = {n: row for n, line in lines.items() if (row := plain(line)) is not None}
    assert {r[0]: tuple(r)[1:] for r in job(spark, f"{data_root}/{folder}").collect()} == expected


def test_odd_business_lines(spark):
    # Documents made up for the test.
    lines = [None, " \t\r", "{", "[{\"business_id\": \"a\"}]", "null", "5", '{"name": "x"}', '{"business_id": 7}', '{"business_id": null}',
             '{"business_id": "a"} {"business_id": "b"}', '{"business_id": "a"}, {"business_id": "b"}', '{"business_id": "a"} x', '{"business_id": "a"}],[{}',
             ' {"city": "Bo\\u0301\\n", "business_id": "a", "categories": ["x", null, "x"], "latitude": "33.4", "longitude": -111, "stars": [1]}\r',
             '{"business_id": "b", "categories": "Bars", "latitude": 1e2, "name": ["n"], "more": {"business_id": "z"}}',
             '{"business_id": "c", "categories": []}', '{"business_id": "' + "long " * 50_000 + '"}']
    rows = parse_business_lines(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")).collect()
    for r in rows:
        expected = _business(lines[r.line_no])
        assert (r.reason is None) == (expected is not None) and r.line == (None if r.reason is None else lines[r.line_no])
        assert expected is None or tuple(r)[1:9] == expected
    assert [r.reason for r in sorted(rows)[:9]] == ["blank", "blank", "not_json", "not_an_object", "not_an_object", "not_an_object",
                                                    "no_business_id", "no_business_id", "no_business_id"]


def test_odd_trip_lines(spark):
    # Trips made up for the test.
    start = "AXL;2023-01-05 10:00:00"
    lines = [None, "", "\r", "x" * 5000, start, f"{start};;;;(1,2)", f'"A;B";"2023-01-05 10:00:00.5";;x;1;"( 1 , 2 )";;"12,5";"M"\r',
             f"{start};;2;1.5;(1,2);(3,4);NaN;M;more;fields", f'{start};"open;;;(1,2);;7;M', f'"A "x" B";2023-01-05 10:00:00;;;;(1,2);;-3.5;',
             "AXL;2023-02-30 10:00:00;;;;(1,2)", f"{start};;;;(1,2,3)", ";" * 20_000]
    rows = parse_trip_lines(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")).collect()
    for r in rows:
        expected = _trip(lines[r.line_no])
        assert (r.reason is None) == (expected is not None), r
        assert expected is None or tuple(r)[1:7] == expected
    found = {r.line_no: r for r in rows}
    assert found[6].invalid_columns == ["fare_amount", "passenger_count"] and found[7].trip_distance == 1.5 and found[7].passenger_count == 2


def test_first_ratings_are_taken_in_file_order_without_a_full_sort(spark, tmp_path):
    for part in range(3):
        (tmp_path / f"part-{part}.txt").write_text("".join(f"{part}::{i}::4::0\nbad line\n" for i in range(400)))
    found = read_ratings(spark, str(tmp_path), max_rows=500)
    assert [(r.userid, r.movieid) for r in found.collect()] == [(0, i) for i in range(400)] + [(1, i) for i in range(100)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
