"""Raw-format readers: exact round trips through the text and document formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import assert_same_rows
from tessera.operators import ratings_file as rf
from tessera.sources.sinks import write_delimited
from tessera.sources.tables import read_table
from tessera.sources.text import read_business_documents, read_rating_lines, read_rectangles, read_trip_feed


def test_ratings_text_file_keeps_line_order(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "rating_lines")
    out = str(tmp_path / "ratings.dat")
    lines.orderBy("line_no").select("line").coalesce(1).write.text(out)
    back = read_rating_lines(spark, out)
    # Text readers end a line at CR LF, so a trailing CR cannot survive the file; the
    # loader strips it anyway.
    assert_same_rows([tuple(r) for r in back.collect()],
                     [(r.line_no, r.line.rstrip("\r")) for r in lines.collect()])
    parsed = rf.parse_rating_lines(back)
    assert parsed.where(F.col("reason").isNull()).count() == rf.loaded(rf.parse_rating_lines(lines)).count()


def test_ratings_text_over_several_files(spark, tmp_path):
    out = str(tmp_path / "many")
    rows = spark.createDataFrame([(f"{i}::{i}::3.5::0",) for i in range(1, 301)], "line string")
    rows.repartition(1).write.text(out + "/a")
    spark.createDataFrame([("9::9::1::0",), ("",)], "line string").write.text(out + "/b")
    back = read_rating_lines(spark, out + "/*")
    got = [r.line_no for r in back.orderBy("line_no").collect()]
    assert got == list(range(1, len(got) + 1)) and len(got) == 302


def test_trip_feed_and_rectangle_files(spark, sf001, tmp_path):
    trips = read_table(spark, sf001, "trips")
    feed = trips.select(F.lit("x").alias("a"), "pickup_time", F.lit("b").alias("b"), F.lit("c").alias("c"),
                        F.lit("d").alias("d"), "pickup_point")
    path = str(tmp_path / "trips")
    feed.write.option("sep", ";").option("header", "false").option("emptyValue", "").csv(path)
    back = read_trip_feed(spark, path)
    expect = trips.select(F.coalesce("pickup_time", F.lit("")), F.coalesce("pickup_point", F.lit("")))
    got = back.select(F.coalesce("pickup_time", F.lit("")), F.coalesce("pickup_point", F.lit("")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))
    zones = read_table(spark, sf001, "zones").where(F.length("rectangle") > 0)
    zpath = str(tmp_path / "zones")
    write_delimited(zones.select("rectangle", "zone_name"), zpath, sep="\t")
    assert sorted(r.rectangle for r in read_rectangles(spark, zpath).collect()) == sorted(
        r.rectangle for r in zones.collect())


def test_business_documents_as_json_lines(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "businesses")
    path = str(tmp_path / "docs")
    docs.write.json(path)
    back = read_business_documents(spark, path)
    assert back.schema == docs.schema
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in docs.collect()])


def test_hotspot_command_reads_raw_files(spark, sf001, tmp_path):
    from tessera.plans import hotspots

    trips = read_table(spark, sf001, "trips")
    feed = trips.select("trip_id", "pickup_time", "vendor_id", "medallion", "dropoff_time", "pickup_point")
    feed.write.option("sep", ";").option("emptyValue", "").csv(str(tmp_path / "feed"))
    zones = read_table(spark, sf001, "zones")
    write_delimited(zones.select("rectangle", "zone_name"), str(tmp_path / "rects"), sep="\t")
    hotspots.main(["--trips", str(tmp_path / "feed"), "--zones", str(tmp_path / "rects"),
                   "--out", str(tmp_path / "csv_out"), "--format", "csv"])
    hotspots.run_hotspots(spark, f"{sf001}/trips.parquet", f"{sf001}/zones.parquet", str(tmp_path / "pq_out"))
    for name in ("hot_zones", "hot_cells"):
        a = spark.read.parquet(str(tmp_path / "csv_out" / name))
        b = spark.read.parquet(str(tmp_path / "pq_out" / name))
        # Empty texts come back from the CSV files as NULL; neither is a valid point or rectangle.
        assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_read_ratings_with_a_row_cap(spark, tmp_path):
    # Made-up ratings file lines, including malformed ones, for the test.
    lines = ["1::10::4.5::0", "bad line", "2::11::3::", "", "x::1::2::0", "3::12::5.5::0", "4::13::1::0::9"]
    out = str(tmp_path / "ratings.dat")
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(out)
    from tessera.sources.text import read_ratings
    got = [tuple(r) for r in read_ratings(spark, out, max_rows=2).collect()]
    assert sorted(got) == [(1, 10, 4.5), (2, 11, 3.0)]
    assert read_ratings(spark, out).count() == 3


def test_conform_names_values_that_do_not_fit(spark):
    from pyspark.sql import types as T
    from tessera.sources.tables import conform
    raw = spark.createDataFrame([("1", "Ann", "x"), ("two", None, "y"), (None, "Cy", "z")],
                                "userid string, name string, extra string")
    schema = T.StructType([T.StructField("userid", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.IntegerType())])
    got = [tuple(r) for r in conform(raw, schema).collect()]
    assert got == [(1, "Ann", None, []), (None, None, None, ["userid"]), (None, "Cy", None, [])]
