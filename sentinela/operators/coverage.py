"""Choose sites one after another so that each brings the most new weight within reach."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sentinela.workspace import new_folder

EARTH_RADIUS_M = 6_371_000.0

# A cell number holds three grid coordinates, each below 2**20 in size for any reach of 7 m or more.
_STEP = 1 << 21
_NEIGHBOURS = [(x * _STEP + y) * _STEP + z for x, y, z in product((-1, 0, 1), repeat=3)]
_WITHIN_TWO = [(x * _STEP + y) * _STEP + z for x, y, z in product(range(-2, 3), repeat=3)]


def on_grid(df: DataFrame, latitude: str, longitude: str, reach_m: float) -> DataFrame:
    """``df`` with each position as a point in space (``_x``, ``_y``, ``_z``) and the grid cell it lies in.

    The unit of length is the straight line between two places ``reach_m``
    apart on the globe, so places are within reach when their points are at
    most 1 apart, and their cells then touch. Rows without a position go.
    """
    unit = 2 * math.sin(reach_m / (2 * EARTH_RADIUS_M))
    lat, lon = F.radians(F.col(latitude).cast("double")), F.radians(F.col(longitude).cast("double"))
    placed = df.where(~F.isnan(lat) & ~F.isnan(lon) & lat.isNotNull() & lon.isNotNull()).withColumns(
        {"_x": F.cos(lat) * F.cos(lon) / unit, "_y": F.cos(lat) * F.sin(lon) / unit, "_z": F.sin(lat) / unit}
    )
    return placed.withColumn("_cell", (F.floor("_x") * _STEP + F.floor("_y")) * _STEP + F.floor("_z"))


def _beside(df: DataFrame) -> DataFrame:
    """Each row once for its own cell and every cell that touches it."""
    return df.withColumn("_cell", F.explode(F.array(*[F.col("_cell") + F.lit(n) for n in _NEIGHBOURS])))


def _in_reach(df: DataFrame) -> DataFrame:
    """Each point once for every cell that may hold a place within its reach, about a third of those that touch its own.

    Such a cell is at most 1 away and is cut by the globe's surface. For a place q
    within reach of p, both on the globe, p * (q - p) lies between -1/2 and 0, and
    q is at most half a cell from the cell's middle along each axis.
    """
    steps = F.array(*[F.struct(*[F.lit(s).alias(n) for n, s in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)])
    moved = df.withColumn("_step", F.explode(steps))
    to_middle = {n: F.col(f"_step.{n}") + 0.5 - (F.col(f"_{n}") - F.floor(f"_{n}")) for n in "xyz"}
    away = sum((F.pow(F.greatest(F.abs(d) - 0.5, F.lit(0.0)), 2) for d in to_middle.values()), F.lit(0.0))
    rise = sum((F.col(f"_{n}") * d for n, d in to_middle.items()), F.lit(0.0))
    half = sum((F.abs(f"_{n}") for n in "xyz"), F.lit(0.0)) / 2
    rounding = 0.01
    kept = moved.where((away <= 1 + 1e-6) & rise.between(-half - 0.5 - rounding, half + rounding))
    cell = F.col("_cell") + (F.col("_step.x") * F.lit(_STEP).cast("long") + F.col("_step.y")) * _STEP + F.col("_step.z")
    return kept.withColumn("_cell", cell).drop("_step")


def _near(x: Column, y: Column, z: Column) -> Column:
    """True where the points (``_x``, ``_y``, ``_z``) and (x, y, z) are within reach."""
    return sum(((F.col(f"_{n}") - other) * (F.col(f"_{n}") - other) for n, other in zip("xyz", (x, y, z))), F.lit(0.0)) <= 1


def _best_per_cell(candidates: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """The candidate of each cell that has the most weight within reach, ties going to the smallest key."""
    around = _in_reach(points).select("_cell", "_weight", *[F.col(f"_{n}").alias(f"_p{n}") for n in "xyz"])
    reached = candidates.drop("_weight").join(around, "_cell").where(_near(F.col("_px"), F.col("_py"), F.col("_pz")))
    gains = reached.groupBy("_cell", key, "_x", "_y", "_z").agg(F.sum("_weight").alias("_gain"))
    best = F.min(F.struct((-F.col("_gain")).alias("_loss"), key, "_x", "_y", "_z")).alias("_best")
    return gains.groupBy("_cell").agg(best).select("_cell", "_best.*").withColumn("_gain", -F.col("_loss")).drop("_loss")


def _promising(candidates: DataFrame, points: DataFrame, cells: int) -> DataFrame:
    """Candidates but for those in cells that cannot be among the ``cells`` best.

    No site gains more than all weight in its own and the touching cells. And
    the best site of a cell gains an eighth of the cell's weight or more, since
    one on a weighted point covers that point's whole octant.
    """
    held = points.groupBy("_cell").agg(F.sum("_weight").alias("_held"))
    least = held.orderBy(F.desc("_held")).limit(cells).agg(F.count("_held").alias("n"), F.min("_held").alias("held")).first()
    bound = least.held / 8 * (1 - 1e-9) if least.n == cells else 0.0
    kept = _beside(held).groupBy("_cell").agg(F.sum("_held").alias("_most")).where(F.col("_most") >= bound)
    return candidates.join(kept, "_cell", "left_semi")


def choose_sites(
    blocks: DataFrame, covered_from: DataFrame, *, key: str, weight: str, latitude: str, longitude: str,
    reach_m: float, sites: int,
) -> list[Row]:
    """The best sites in order, each a row of ``key`` and ``_gain``, the weight it newly brings within reach.

    Every site is on a block, and is the one that gains most after the sites
    before it; ties go to the smallest key. Blocks within reach of a row of
    ``covered_from`` (columns ``latitude`` and ``longitude``) have nothing left
    to gain but may hold a site. ``key`` is unique. Blocks without a position
    are left out, and null or negative weights count as 0. There are fewer
    sites only if nothing is left to gain.

    A site changes what others gain only in the 125 cells around it. So all
    sites lie in the ``125 * sites`` cells that gain most at the start, and only
    the best candidate of each is brought to the driver. Later gains can only be
    lower, so a cell is worked out again only when it comes first.
    """
    spark = blocks.sparkSession
    placed = on_grid(blocks.withColumn("_weight", F.col(weight).cast("double")), latitude, longitude, reach_m)
    folder = new_folder(spark, "site_choice")
    placed.select(key, "_weight", "_x", "_y", "_z", "_cell").write.parquet(f"{folder}/blocks")
    every = spark.read.parquet(f"{folder}/blocks")

    # positions may be many more than blocks, so the blocks are copied to the cells in reach
    watched = on_grid(covered_from.select(latitude, longitude).distinct(), latitude, longitude, reach_m)
    watched = watched.select(F.col("_cell").alias("_c"), *[F.col(f"_{n}").alias(f"_s{n}") for n in "xyz"])
    within = (F.col("_cell") == F.col("_c")) & _near(F.col("_sx"), F.col("_sy"), F.col("_sz"))
    weighted = every.where("_weight > 0")
    covered = _in_reach(weighted.drop("_weight")).join(watched, within, "left_semi").select(key).distinct()
    weighted.join(covered, key, "left_anti").write.parquet(f"{folder}/open")
    still_open = spark.read.parquet(f"{folder}/open")

    most_cells = len(_WITHIN_TWO) * sites
    _promising(every, still_open, most_cells).repartitionByRange("_cell").sortWithinPartitions("_cell").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    first = _best_per_cell(candidates, still_open, key).orderBy(F.desc("_gain"), key).limit(most_cells)
    best = {row["_cell"]: row for row in first.collect()}

    chosen: list[Row] = []
    outdated: set[int] = set()
    while best and len(chosen) < sites:
        top = min(best.values(), key=lambda row: (-row["_gain"], row[key]))
        if top["_cell"] not in outdated:
            chosen.append(top)
            outdated |= {top["_cell"] + n for n in _WITHIN_TWO} & best.keys()
            continue
        sure = max((row["_gain"] for cell, row in best.items() if cell not in outdated), default=0.0)
        again = [cell for cell in outdated if best[cell]["_gain"] >= sure]
        beside = sorted({cell + n for cell in again for n in _NEIGHBOURS})
        left = still_open.where(F.col("_cell").isin(beside))
        for site in chosen:
            left = left.where(~_near(*[F.lit(site[f"_{n}"]) for n in "xyz"]))
        found = _best_per_cell(candidates.where(F.col("_cell").isin(again)), left, key).collect()
        for cell in again:
            del best[cell]
        best |= {row["_cell"]: row for row in found}
        outdated -= set(again)
    return chosen
