"""Business search jobs over a folder of tables, with their text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import business as bz
from tessera.session import run_dir
from tessera.sources.sinks import write_delimited
from tessera.sources.tables import SCHEMAS, table_path

#: Search parameters of the standard reports.
CITY = "Sunvale"
LOCATION = (33.42, -111.93)
FILTER_CATEGORIES = ["Buffets", "Mexican"]
NEARBY_CATEGORIES = ["Buffets"]
NEARBY_MILES = 10.0
NEAREST_CATEGORY = "Restaurants"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business documents read with the declared document schema."""
    return spark.read.schema(SCHEMAS["businesses"]).parquet(table_path(data_dir, "businesses"))


def businesses_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one record per business and return the stored table."""
    out = run_dir(spark, "businesses")
    bz.ingest(_documents(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def business_city_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose address names the city; also exported as ``name$address$city$state`` lines."""
    found = bz.in_city(_documents(spark, data_dir), CITY)
    write_delimited(found, run_dir(spark, "city_search"), sep="$")
    return found


def business_category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return bz.in_categories(_documents(spark, data_dir), FILTER_CATEGORIES)


def business_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return bz.with_distance(_documents(spark, data_dir), *LOCATION)


def business_nearby_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of category matches within the radius; also exported one name per line."""
    found = bz.nearby(_documents(spark, data_dir), NEARBY_CATEGORIES, *LOCATION, NEARBY_MILES)
    write_delimited(found, run_dir(spark, "nearby_search"), sep="\n")
    return found


def business_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bz.category_counts(_documents(spark, data_dir))


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return bz.nearest(_documents(spark, data_dir), NEAREST_CATEGORY, *LOCATION, k=10)


def business_pairs_within(spark: SparkSession, data_dir: str) -> DataFrame:
    return bz.pairs_within(_documents(spark, data_dir), max_miles=0.01)


def business_cluster_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites of businesses in one building; the list of members is stored as well."""
    out = run_dir(spark, "business_sites")
    bz.site_members(_documents(spark, data_dir)).write.parquet(out)
    return bz.cluster_sites(spark.read.parquet(out))


def business_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three searches, each written to a path of its own, where it replaces an earlier result."""
    out = run_dir(spark, "business_searches")
    searches = [bz.Search("verde", f"{out}/verde", city="Palo Verde"),
                bz.Search("pizza", f"{out}/pizza", categories=("Pizza", "Bars"), latitude=33.50, longitude=-112.07,
                          max_miles=5.0),
                bz.Search("nowhere", f"{out}/nowhere", city="Atlantis")]
    return bz.run_searches(_documents(spark, data_dir), searches, mode="overwrite")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text export as ``value``."""
    return spark.read.text(path).select(F.col("value"))
