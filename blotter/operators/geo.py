"""Hexagonal hotspots: incident counts per ~0.74 km2 cell for 7- and 30-day windows.

Cells come from pure column arithmetic: an equirectangular projection to
kilometres around the map centre, then pointy-top axial hexagon coordinates
with cube rounding. No per-row library call is needed, so binning stays
inside whole-stage code generation and aggregates partially before the
shuffle (a single busy address cannot overload one task).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import h3
from blotter.functions import numeric as N
from blotter.functions import parse as P

ORIGIN_LAT = 38.95
ORIGIN_LON = -77.05
KM_PER_DEG_LAT = 110.574
KM_PER_DEG_LON = 111.320 * math.cos(math.radians(ORIGIN_LAT))
EDGE_KM = 0.534
H3_RESOLUTION = 8
"""H3 cells of this resolution are about as large as this module's own."""
WINDOWS = (7, 30)
INTENSITY_EXPONENT = 0.6


def hex_cell(lat: Column, lon: Column, edge_km: float = EDGE_KM) -> tuple[Column, Column]:
    """Axial (q, r) of the pointy-top hexagon containing a point."""
    y = (lat - ORIGIN_LAT) * KM_PER_DEG_LAT
    x = (lon - ORIGIN_LON) * KM_PER_DEG_LON
    q = (math.sqrt(3) / 3 * x - y / 3) / edge_km
    r = (2.0 / 3 * y) / edge_km
    cx, cz = q, r
    cy = -q - r
    rx, ry, rz = F.rint(cx), F.rint(cy), F.rint(cz)
    dx, dy, dz = F.abs(rx - cx), F.abs(ry - cy), F.abs(rz - cz)
    fx = F.when((dx > dy) & (dx > dz), -ry - rz).otherwise(rx)
    fz = F.when((dx > dy) & (dx > dz), rz).when(dy > dz, rz).otherwise(-rx - ry)
    return fx.cast("long"), fz.cast("long")


def hex_vertices(q: Column, r: Column, edge_km: float = EDGE_KM) -> Column:
    """Six corner points (lat, lng), at 60*i - 30 degrees from the centre, to 5 decimals."""
    cx = edge_km * math.sqrt(3) * (q + r / 2)
    cy = 1.5 * edge_km * r

    def corner(i: Column) -> Column:
        a = F.radians(i * 60 - 30)
        vx = cx + F.cos(a) * edge_km
        vy = cy + F.sin(a) * edge_km
        return F.struct(N.round_half_even(vy / KM_PER_DEG_LAT + ORIGIN_LAT, 5).alias("lat"),
                        N.round_half_even(vx / KM_PER_DEG_LON + ORIGIN_LON, 5).alias("lng"))

    return F.transform(F.sequence(F.lit(0), F.lit(5)), corner)


def recent_geocoded(fct: DataFrame, as_of) -> DataFrame:
    """Geocoded rows in [as_of - 30 d, as_of + 1 d], one per window they belong to."""
    t = P.timestamp_literal(as_of)
    occ = F.col("occurred_at")
    age = F.datediff(F.to_date(t), F.to_date(occ))
    windows = F.filter(F.array(*[F.when(age <= w, F.lit(w)) for w in WINDOWS]), lambda x: x.isNotNull())
    return (fct.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                      & (occ >= F.timestamp_add("DAY", F.lit(-max(WINDOWS)), t))
                      & (occ <= F.timestamp_add("DAY", F.lit(1), t)))
               .select(F.explode(windows).alias("window"), "latitude", "longitude", "offense_category"))


def hotspot_rows(fct: DataFrame, as_of) -> DataFrame:
    """Recent geocoded rows with their cell."""
    q, r = hex_cell(F.col("latitude"), F.col("longitude"))
    return recent_geocoded(fct, as_of).select("window", q.alias("hex_q"), r.alias("hex_r"), "offense_category")


def hex_hotspots(fct: DataFrame, as_of) -> DataFrame:
    """Count and most frequent category per (window, cell)."""
    per_cat = (hotspot_rows(fct, as_of).groupBy("window", "hex_q", "hex_r", "offense_category")
                                       .agg(F.count(F.lit(1)).alias("n")))
    return (per_cat.groupBy("window", "hex_q", "hex_r")
                   .agg(F.sum("n").cast("long").alias("count"),
                        F.max_by("offense_category", F.struct("n", "offense_category")).alias("top_category"))
                   .select(F.col("window").cast("int").alias("window"), "hex_q", "hex_r", "count", "top_category"))


def hex_boundaries(hotspots: DataFrame) -> DataFrame:
    """Corner points of every distinct occupied cell."""
    cells = hotspots.select("hex_q", "hex_r").distinct()
    return cells.select("hex_q", "hex_r", hex_vertices(F.col("hex_q"), F.col("hex_r")).alias("vertices"))


def hotspot_intensity(hotspots: DataFrame) -> DataFrame:
    """``(count / busiest count of the window) ^ 0.6`` per cell."""
    top = F.max("count").over(Window.partitionBy("window"))
    return hotspots.select("window", "hex_q", "hex_r", "count",
                           F.pow(F.col("count") / top, INTENSITY_EXPONENT).alias("intensity"))


def hotspot_cells_h3(fct: DataFrame, as_of) -> DataFrame:
    """Count, most frequent category and outline per window and H3 cell, to join with other data on that grid.

    Coordinates outside the Earth's range are left out. Equal coordinates are counted
    before their cell is looked up, so a busy address costs one lookup.
    """
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    places = (recent_geocoded(fct, as_of).where(on_earth).groupBy("window", "latitude", "longitude", "offense_category")
              .agg(F.count(F.lit(1)).alias("n")))
    per_category = (h3.with_cell(places, "latitude", "longitude", H3_RESOLUTION).groupBy("window", "cell", "offense_category")
                    .agg(F.sum("n").alias("n"), F.min(F.struct("latitude", "longitude")).alias("at")))
    cells = per_category.groupBy("window", "cell").agg(
        F.sum("n").alias("count"), F.max_by("offense_category", F.struct("n", "offense_category")).alias("top_category"),
        F.min("at").alias("at")).select("window", "cell", "count", "top_category", "at.*")
    return (h3.with_outline(cells, "latitude", "longitude", H3_RESOLUTION)
            .select(F.col("window").cast("int").alias("window"), "cell", "count", "top_category", "vertices"))
