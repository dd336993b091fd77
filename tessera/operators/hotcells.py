"""Space-time hot-spot analysis of taxi pickups on a grid of 0.01 degree by one day.

Pipeline: bin readable pickups into cells, count per occupied cell, take population
moments over *all* grid cells (empty ones included), sum each cell's occupied
neighbourhood, and score it.

Scale: the heavy step is the scan and the per-cell count, a map-side partial
aggregate whose output is bounded by the grid (102,951 cells by default) whatever the
number of trips, so one hot pickup point costs one row per task. Every later step
works on at most that many rows. The neighbourhood sum sends each occupied cell's
count to its 27 positions and aggregates -- linear in occupied cells, with no
all-pairs band join. Moments enter the scores as a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.graphs import smallest_reachable
from tessera.functions.grid import STUDY_GRID, Grid, offsets_3d
from tessera.functions.parsing import parse_pickup_time
from tessera.operators.trips import CELL_COUNTS_CTE, binned
from tessera.session import checkpoint_root

CELL = ["x", "y", "z"]


def cell_counts(trips: DataFrame, grid: Grid = STUDY_GRID, by: tuple[str, ...] = ()) -> DataFrame:
    """Pickups per occupied grid cell ``(by..., x, y, z, n)``; repeated rows count each time.

    Rows that are unreadable or outside the grid get NULL cell numbers and fall into
    one group that is dropped after counting, so each row is parsed once in one
    projection and the filter runs on the (grid-bounded) aggregate.
    """
    cells = binned(trips, grid, keep=by, in_grid_only=True)
    counted = cells.groupBy(*by, *CELL).agg(F.count(F.lit(1)).alias("n"))
    # The test is phrased on the count, so the optimizer keeps it after the aggregate
    # instead of pushing a copy of the whole cell expression below it.
    return counted.where(F.when(F.col("n") > 0, F.col("x").isNotNull()).otherwise(F.lit(False)))


def grid_moments(counts: DataFrame, grid: Grid = STUDY_GRID, by: tuple[str, ...] = ()) -> DataFrame:
    """Population mean and standard deviation of counts over every grid cell, empty ones included.

    Not ``avg``/``stddev_pop`` of the occupied cells: the denominator is the grid size.
    With no occupied cell every figure is 0 (one row when ``by`` is empty).
    """
    n_cells = float(grid.cells)
    sums = counts.groupBy(*by).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
                                   F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).cast("long").alias("sum_sq"))
    mean = F.col("total") / F.lit(n_cells)
    var = F.col("sum_sq") / F.lit(n_cells) - mean * mean
    return sums.select(*by, F.lit(grid.cells).cast("long").alias("cells"), "total", "sum_sq",
                       mean.alias("mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"))


def neighbor_sums(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """For each occupied cell: occupied cells within one step on every axis (itself included)
    and their summed count, as ``(by..., x, y, z, neighbors, neighbor_sum)``.

    Each occupied cell sends its count to the 27 positions around it, flagging the one
    sent to itself; positions that received their own flag are the occupied ones, so no
    join back to the counts is needed. Day 31 is not next to day 1; empty cells never count.
    """
    return _neighbourhoods(_spread(counts, by), by).drop("n")


def _spread(counts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    o = F.explode(offsets_3d()).alias("o")
    return (counts.select(*by, *CELL, "n", o)
            .select(*by, (F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"),
                    (F.col("z") + F.col("o.dz")).alias("z"), "n",
                    ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("self")))


def _neighbourhoods(spread: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Aggregate spread counts per position; keep occupied positions with their own count ``n``."""
    sums = (spread.groupBy(*by, *CELL)
            .agg(F.count(F.lit(1)).cast("int").alias("neighbors"), F.sum("n").alias("neighbor_sum"),
                 F.max("self").alias("occupied"), F.sum(F.when(F.col("self"), F.col("n"))).alias("own")))
    return sums.where("occupied").drop("occupied").withColumnRenamed("own", "n")


def _zscore(s: Column, w: Column, mean: Column, sd: Column, n_cells: int) -> Column:
    n = F.lit(float(n_cells))
    w = w.cast("double")
    den = sd * F.sqrt((n * w - w * w) / (n - 1))
    return F.try_divide(s - mean * w, den)


def _scored(trips: DataFrame, grid: Grid, by: tuple[str, ...], standard: bool) -> DataFrame:
    # Each occupied cell's own count rides along the neighbourhood aggregate, so the
    # moments are taken from that same result and the trips are scanned once.
    sums = _neighbourhoods(_spread(cell_counts(trips, grid, by), by), by)
    moments = grid_moments(sums, grid, by)
    if by:
        # One moments row per group; the groups (e.g. months) are few.
        sums = sums.join(moments.select(*by, "mean", "sd"), list(by))
        mean, sd = F.col("mean"), F.col("sd")
    else:
        m = moments.select(F.struct("mean", "sd").alias("m")).scalar()
        mean, sd = m.getField("mean"), m.getField("sd")
    w = (grid.in_grid_neighbours(F.col("x"), F.col("y"), F.col("z")) if standard else F.col("neighbors"))
    return sums.select(*by, *CELL, _zscore(F.col("neighbor_sum"), w, mean, sd, grid.cells).alias("zscore"))


def cell_scores(trips: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Getis-Ord style z-score of every occupied cell, ``(x, y, z, zscore)``.

    The neighbour weight ``W`` counts only *occupied* cells of the 3x3x3 block while the
    moments cover all grid cells: ``(S - mean*W) / (sd * sqrt((N*W - W^2)/(N-1)))``.
    NULL where the denominator is 0; no rows when nothing falls in the grid.
    """
    return _scored(trips, grid, (), standard=False)


def standard_gi_star(trips: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Standard Gi* (Ord and Getis, 1995) with binary weights: ``W`` counts every in-grid
    cell of the 3x3x3 block, empty or not (8 to 27), so edge cells are not penalised."""
    return _scored(trips, grid, (), standard=True)


def hot_order() -> list[Column]:
    """Hottest first; ties by x, y, z ascending."""
    return [F.desc("zscore"), F.asc("x"), F.asc("y"), F.asc("z")]


def hot_cells(trips: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Every occupied cell, hottest first (ties by x, y, z): ``(x, y, z)``."""
    return cell_scores(trips, grid).orderBy(*hot_order()).select(*CELL)


def hot_cells_top(trips: DataFrame, grid: Grid = STUDY_GRID, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring cells with rank and score; cells with a NULL score are left out."""
    top = cell_scores(trips, grid).where(F.col("zscore").isNotNull()).orderBy(*hot_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*hot_order())).alias("rank"), *CELL, "zscore")


def hot_cells_by_month(trips: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Cell scores computed separately within each calendar month ``yyyy-MM`` of pickup."""
    with_month = trips.withColumn("month", F.date_format(parse_pickup_time(F.col("pickup_time")), "yyyy-MM"))
    return _scored(with_month, grid, ("month",), standard=False)


def connected_cells(cells: DataFrame, block: int = 8) -> DataFrame:
    """Label cells ``(x, y, z)`` by connected component under 26-adjacency.

    Cells are grouped into cubes of ``block`` cells a side; components inside a cube
    (at most ``block**3`` distinct cells, a fixed bound) are found by union-find in one
    task. Only the much smaller graph of these pieces, linked where adjacent cells sit
    in different cubes, is then solved by rounds of distributed min-label propagation,
    so the number of rounds follows the component diameter in cubes, not in cells.
    Returns ``(x, y, z, label)`` with ``label`` the smallest member by x, then y, then z.
    """
    checkpoint_root(cells.sparkSession)

    # Defined here so that it is shipped to executors by value with the job.
    def block_components(pdf):
        """Union-find over the cells of one block (at most ``block**3`` distinct cells)."""
        import pandas as pd
        cells = list(zip(pdf["x"].tolist(), pdf["y"].tolist(), pdf["z"].tolist()))
        parent = {c: c for c in cells}

        def find(c):
            while parent[c] != c:
                parent[c] = parent[parent[c]]
                c = parent[c]
            return c

        for c in cells:
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    for dz in (-1, 0, 1):
                        n = (c[0] + dx, c[1] + dy, c[2] + dz)
                        if n in parent:
                            a, b = find(c), find(n)
                            if a != b:
                                parent[max(a, b)] = min(a, b)
        roots = [find(c) for c in cells]
        return pd.DataFrame({"x": pdf["x"], "y": pdf["y"], "z": pdf["z"],
                             "lx": [r[0] for r in roots], "ly": [r[1] for r in roots], "lz": [r[2] for r in roots]})

    cube = [F.floor(F.col(c) / block).alias(f"b{c}") for c in CELL]
    pieces = (cells.select(*CELL).distinct().select(*CELL, *cube)
              .groupBy("bx", "by", "bz")
              .applyInPandas(block_components, "x int, y int, z int, lx int, ly int, lz int")
              .select(*CELL, F.struct(F.col("lx").alias("x"), F.col("ly").alias("y"),
                                      F.col("lz").alias("z")).alias("piece"))
              .checkpoint())
    o = F.explode(offsets_3d()).alias("o")
    reach = (pieces.select(*CELL, "piece", o)
             .select((F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"),
                     (F.col("z") + F.col("o.dz")).alias("z"), F.col("piece").alias("a")))
    edges = (reach.join(pieces.withColumnRenamed("piece", "b"), CELL)
             .where(F.col("a") != F.col("b")).select("a", "b").distinct())
    labels = smallest_reachable(pieces.select(F.col("piece").alias("node")).distinct(), edges)
    return pieces.join(labels, pieces["piece"] == labels["node"]).select(*CELL, "label")


def hot_cell_clusters(trips: DataFrame, grid: Grid = STUDY_GRID, threshold: float = 1.96) -> DataFrame:
    """Hot cells (score at least ``threshold``) grouped into clusters of adjacent cells.

    Returns each hot cell with its cluster's smallest member and the cluster size.
    """
    hot = cell_scores(trips, grid).where(F.col("zscore") >= threshold).select(*CELL)
    labels = connected_cells(hot)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        *CELL, F.col("label.x").alias("cluster_x"), F.col("label.y").alias("cluster_y"),
        F.col("label.z").alias("cluster_z"), "cluster_size")


# ---------------------------------------------------------------------------
# SQL statements of the results. The neighbourhood is written as a plain band self-join, so the tests
# check the offset-based rewrite independently.

CELL_COUNTS_SQL = f"WITH {CELL_COUNTS_CTE} SELECT x, y, z, n FROM cells"

GRID_MOMENTS_SQL = f"""
WITH {CELL_COUNTS_CTE},
s AS (SELECT coalesce(sum(n), 0)::BIGINT AS total, coalesce(sum(n * n), 0)::BIGINT AS sum_sq FROM cells)
SELECT 102951::BIGINT AS cells, total, sum_sq, total / 102951.0 AS mean,
       sqrt(greatest(sum_sq / 102951.0 - (total / 102951.0) ^ 2, 0)) AS sd
FROM s
"""

NEIGHBOR_SUMS_SQL = f"""
WITH {CELL_COUNTS_CTE}
SELECT a.x, a.y, a.z, count(*)::INTEGER AS neighbors, sum(b.n) AS neighbor_sum
FROM cells a JOIN cells b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
GROUP BY a.x, a.y, a.z
"""

_SCORES_CTE = f"""{CELL_COUNTS_CTE},
m AS (SELECT sum(n) / 102951.0 AS mean, sqrt(greatest(sum(n * n) / 102951.0 - (sum(n) / 102951.0) ^ 2, 0)) AS sd
      FROM cells),
nb AS (SELECT a.x, a.y, a.z, count(*) AS w, sum(b.n) AS s
       FROM cells a JOIN cells b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
       GROUP BY a.x, a.y, a.z),
scores AS (SELECT x, y, z,
                  CASE WHEN m.sd * sqrt((102951.0 * w - w * w) / 102950.0) = 0 THEN NULL
                       ELSE (s - m.mean * w) / (m.sd * sqrt((102951.0 * w - w * w) / 102950.0)) END AS zscore
           FROM nb, m)"""

CELL_SCORES_SQL = f"WITH {_SCORES_CTE} SELECT x, y, z, zscore FROM scores"

HOT_CELL_ANALYSIS_SQL = f"WITH {_SCORES_CTE} SELECT x, y, z FROM scores ORDER BY zscore DESC, x, y, z"

HOT_CELLS_TOP_SQL = f"""
WITH {_SCORES_CTE}
SELECT CAST(row_number() OVER (ORDER BY zscore DESC, x, y, z) AS INTEGER) AS rank, x, y, z, zscore
FROM scores WHERE zscore IS NOT NULL ORDER BY zscore DESC, x, y, z LIMIT 50
"""

STANDARD_GI_STAR_SQL = f"""
WITH {CELL_COUNTS_CTE},
m AS (SELECT sum(n) / 102951.0 AS mean, sqrt(greatest(sum(n * n) / 102951.0 - (sum(n) / 102951.0) ^ 2, 0)) AS sd
      FROM cells),
nb AS (SELECT a.x, a.y, a.z, sum(b.n) AS s,
              ((least(a.x + 1, -7370) - greatest(a.x - 1, -7450) + 1) * (least(a.y + 1, 4090) - greatest(a.y - 1, 4050) + 1)
               * (least(a.z + 1, 31) - greatest(a.z - 1, 1) + 1))::DOUBLE AS w
       FROM cells a JOIN cells b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
       GROUP BY a.x, a.y, a.z)
SELECT x, y, z,
       CASE WHEN m.sd * sqrt((102951.0 * w - w * w) / 102950.0) = 0 THEN NULL
            ELSE (s - m.mean * w) / (m.sd * sqrt((102951.0 * w - w * w) / 102950.0)) END AS zscore
FROM nb, m
"""
