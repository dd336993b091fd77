"""Business document search: by address text, category, distance and proximity pairs.

Distances are haversine miles on a 3959-mile sphere. The category test is an exact,
case-sensitive element match evaluated before any distance, so cheap rows drop first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geo import chord_for_miles, haversine_miles, unit_vector
from tessera.functions.graphs import smallest_reachable
from tessera.sources.sinks import delimited_lines

DOCUMENT_COLUMNS = ["business_id", "name", "full_address", "city", "state", "categories", "latitude",
                    "longitude"]


def ingest(documents: DataFrame) -> DataFrame:
    """One record per ``business_id`` with its fields as stored (documents with one id are identical)."""
    return documents.select(*DOCUMENT_COLUMNS).dropDuplicates(["business_id"])


def in_city(businesses: DataFrame, city: str) -> DataFrame:
    """Documents whose full address contains ``city`` (case-sensitive substring; the city field is not tested)."""
    return (businesses.where(F.col("full_address").contains(F.lit(city)))
            .select("name", "full_address", "city", "state"))


def has_any_category(categories: list[str]) -> Column:
    """True when some element equals a requested category exactly; never NULL."""
    if not categories:
        return F.lit(False)
    wanted = F.array(*[F.lit(c) for c in categories])
    return F.coalesce(F.arrays_overlap(F.col("categories"), wanted), F.lit(False))


def in_categories(businesses: DataFrame, categories: list[str]) -> DataFrame:
    """Each document row having any requested category, once: ``(business_id, name)``."""
    return businesses.where(has_any_category(categories)).select("business_id", "name")


def distance_from(latitude: float, longitude: float) -> Column:
    return haversine_miles(F.lit(float(latitude)), F.lit(float(longitude)), F.col("latitude"), F.col("longitude"))


def with_distance(businesses: DataFrame, latitude: float, longitude: float) -> DataFrame:
    """Every document row with ``distance_miles`` from the location (NULL without coordinates)."""
    return businesses.select("business_id", "name", distance_from(latitude, longitude).alias("distance_miles"))


def nearby(businesses: DataFrame, categories: list[str], latitude: float, longitude: float,
           max_miles: float) -> DataFrame:
    """Names of documents in any category within ``max_miles`` of the location; repeats kept."""
    return (businesses.where(has_any_category(categories))
            .where(distance_from(latitude, longitude) <= F.lit(float(max_miles))).select("name"))


def category_counts(businesses: DataFrame) -> DataFrame:
    """Distinct businesses per (city, category) as exact text; NULL cities and elements left out."""
    exploded = (businesses.where(F.col("city").isNotNull())
                .select("business_id", "city", F.explode("categories").alias("category"))
                .where(F.col("category").isNotNull()))
    return exploded.groupBy("city", "category").agg(F.countDistinct("business_id").alias("n_businesses"))


def _located(businesses: DataFrame) -> DataFrame:
    return (businesses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .dropDuplicates(["business_id"]))


def nearest(businesses: DataFrame, category: str, latitude: float, longitude: float, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the category nearest the location, ties by id:
    ``(rank, business_id, name, distance_miles)``. Each task keeps only its own top ``k``."""
    order = [F.asc("distance_miles"), F.asc("business_id")]
    cands = (_located(businesses.where(has_any_category([category])))
             .select("business_id", "name", distance_from(latitude, longitude).alias("distance_miles")))
    top = cands.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "business_id", "name",
                      "distance_miles")


def pairs_within(businesses: DataFrame, max_miles: float = 0.01) -> DataFrame:
    """Pairs of distinct located businesses ``a < b`` at most ``max_miles`` apart.

    Points are placed on the unit sphere and binned into cubes whose side exceeds the
    chord of ``max_miles``; two points that close lie in the same or adjacent cubes.
    Each business is joined from its own cube against the 27 cubes around every
    other, so each candidate pair meets once, and the exact haversine test decides.
    No pole or date-line special cases are needed. Spark judges the businesses by the size of their
    compressed files and would broadcast them all; the hint has both sides shuffled.
    """
    side = chord_for_miles(max_miles) * 1.001 + 1e-12
    located = _located(businesses).select("business_id", "latitude", "longitude")
    u = unit_vector(F.col("latitude"), F.col("longitude"))
    cubed = located.select("*", *[F.floor(c / F.lit(side)).alias(n) for c, n in zip(u, ["cx", "cy", "cz"])])
    home = cubed.select(F.col("business_id").alias("business_id_b"), F.col("latitude").alias("lat_b"),
                        F.col("longitude").alias("lon_b"), "cx", "cy", "cz")
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    around = (cubed.select(F.col("business_id").alias("business_id_a"), F.col("latitude").alias("lat_a"),
                           F.col("longitude").alias("lon_a"), "cx", "cy", "cz", F.explode(offsets).alias("o"))
              .select("business_id_a", "lat_a", "lon_a", (F.col("cx") + F.col("o.a")).alias("cx"),
                      (F.col("cy") + F.col("o.b")).alias("cy"), (F.col("cz") + F.col("o.c")).alias("cz")))
    cand = around.join(home.hint("merge"), ["cx", "cy", "cz"]).where(F.col("business_id_a") < F.col("business_id_b"))
    dist = haversine_miles(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (cand.select("business_id_a", "business_id_b", dist.alias("distance_miles"))
            .where(F.col("distance_miles") <= F.lit(float(max_miles))))


def site_members(businesses: DataFrame, max_miles: float = 0.01) -> DataFrame:
    """Businesses that share a building: ``(business_id, site, categories)``.

    Located businesses are linked when at most ``max_miles`` apart; a site is a connected group of two
    or more, named by its smallest id. Businesses at the very same place are one node of the graph, so a
    large building adds no pairs among its tenants. No join broadcasts, as each side grows with the businesses.
    """
    located = _located(businesses).select("business_id", "latitude", "longitude", "categories")
    places = located.groupBy("latitude", "longitude").agg(F.min("business_id").alias("business_id"))
    links = pairs_within(places, max_miles).select(F.col("business_id_a").alias("a"), F.col("business_id_b").alias("b"))
    sites = smallest_reachable(places.select(F.col("business_id").alias("node")), links)
    named = (places.join(sites.hint("merge"), places["business_id"] == sites["node"])
             .select("latitude", "longitude", F.col("label").alias("site")))
    members = located.join(named.hint("merge"), ["latitude", "longitude"]).select("business_id", "site", "categories")
    shared = members.groupBy("site").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("site")
    return members.join(shared.hint("merge"), "site").select("business_id", "site", "categories")


def cluster_sites(members: DataFrame) -> DataFrame:
    """Each site's number of businesses and its distinct categories in ascending order."""
    each = members.select("site", "business_id", F.explode_outer("categories").alias("category"))
    return each.groupBy("site").agg(F.countDistinct("business_id").alias("n_businesses"),
                                    F.array_sort(F.collect_set("category")).alias("categories"))


@dataclass(frozen=True)
class Search:
    """A search and the folder its text lines go to: by ``city``, or else by ``categories`` within
    ``max_miles`` of ``(latitude, longitude)``."""

    name: str
    path: str
    city: str | None = None
    categories: tuple[str, ...] = ()
    latitude: float = 0.0
    longitude: float = 0.0
    max_miles: float = 0.0

    def lines(self, businesses: DataFrame) -> DataFrame:
        """``$``-separated address fields of a city search, or the names found nearby."""
        if self.city is not None:
            return delimited_lines(in_city(businesses, self.city), "$")
        found = nearby(businesses, list(self.categories), self.latitude, self.longitude, self.max_miles)
        return delimited_lines(found, "$")


def run_searches(businesses: DataFrame, searches: list[Search], mode: str = "error") -> DataFrame:
    """Write the lines of every search to its path and return them all as ``(request, line)``.

    ``mode`` is Spark's save mode: by default a path in use is an error, ``overwrite`` replaces an earlier
    output. A search without matches leaves an empty output.
    """
    results = []
    for search in searches:
        found = search.lines(businesses)
        found.write.mode(mode).text(search.path)
        results.append(found.select(F.lit(search.name).alias("request"), F.col("value").alias("line")))
    return reduce(DataFrame.unionByName, results)


# ---------------------------------------------------------------------------
# SQL statements of what the jobs above return.

_HAVERSINE = ("(3959 * 2 * atan2(sqrt(CASE WHEN {a} > 1 THEN 1 WHEN {a} < 0 THEN 0 ELSE {a} END),"
              " sqrt(1 - CASE WHEN {a} > 1 THEN 1 WHEN {a} < 0 THEN 0 ELSE {a} END)))")
_A = ("(sin(radians({lat2} - {lat1}) / 2) ^ 2 + cos(radians({lat1})) * cos(radians({lat2}))"
      " * sin(radians({lon2} - {lon1}) / 2) ^ 2)")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return _HAVERSINE.format(a=_A.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2))


BUSINESSES_INGEST_SQL = """
SELECT DISTINCT ON (business_id) business_id, name, full_address, city, state, categories, latitude, longitude
FROM businesses
"""

BUSINESS_CITY_SEARCH_SQL = """
SELECT name, full_address, city, state FROM businesses WHERE contains(full_address, 'Sunvale')
"""

BUSINESS_CATEGORY_FILTER_SQL = """
SELECT business_id, name FROM businesses
WHERE list_has_any(categories, ['Buffets', 'Mexican'])
"""

BUSINESS_DISTANCES_SQL = f"""
SELECT business_id, name, {haversine_sql('33.42', '-111.93', 'latitude', 'longitude')} AS distance_miles
FROM businesses
"""

BUSINESS_NEARBY_SEARCH_SQL = f"""
SELECT name FROM businesses
WHERE list_contains(categories, 'Buffets')
  AND {haversine_sql('33.42', '-111.93', 'latitude', 'longitude')} <= 10
"""

BUSINESS_CATEGORY_COUNTS_SQL = """
SELECT city, category, count(DISTINCT business_id) AS n_businesses
FROM (SELECT business_id, city, unnest(categories) AS category FROM businesses WHERE city IS NOT NULL)
WHERE category IS NOT NULL GROUP BY city, category
"""

NEAREST_BUSINESSES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (business_id) business_id, name,
                  {haversine_sql('33.42', '-111.93', 'latitude', 'longitude')} AS distance_miles
           FROM businesses
           WHERE list_contains(categories, 'Restaurants') AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY distance_miles, business_id) AS INTEGER) AS rank, business_id, name,
       distance_miles
FROM c ORDER BY distance_miles, business_id LIMIT 10
"""

BUSINESS_PAIRS_WITHIN_SQL = f"""
WITH c AS (SELECT DISTINCT business_id, latitude, longitude FROM businesses
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT * FROM (
  SELECT a.business_id AS business_id_a, b.business_id AS business_id_b,
         {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_miles
  FROM c a JOIN c b ON a.business_id < b.business_id
   AND abs(a.latitude - b.latitude) < 0.001) WHERE distance_miles <= 0.01
"""
