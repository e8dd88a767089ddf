"""H3 cells against published indexes, and outlines against what a grid of cells must satisfy."""

import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.functions import h3

PUBLISHED = [
    (37.3615593, -122.0553238, 7, "87283472bffffff"), (37.775938728915946, -122.41795063018799, 9, "8928308280fffff"),
    (37.345793375368, -121.976375972551, 5, "85283473fffffff"), (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    # Pentagons around one corner of the icosahedron.
    (64.70000012793487, 10.53619907546767, 0, "8009fffffffffff"), (64.70000012793487, 10.53619907546767, 1, "81083ffffffffff"),
    (64.70000012793487, 10.53619907546767, 2, "820807fffffffff"),
]


def points(spark, rows):
    return spark.createDataFrame(rows, "lat double, lng double")


def test_published_cells(spark):
    for lat, lng, resolution, cell in PUBLISHED:
        assert h3.with_cell(points(spark, [(lat, lng)]), "lat", "lng", resolution).first().cell == cell


def test_base_cells_go_from_north_to_south():
    places = [h3._place(int(c.split(".")[0]), *map(int, c.split(".")[1])) for c in h3.BASE_CELLS]
    assert len(places) == 122
    assert all(a[2] > b[2] for a, b in zip(places, places[1:]))


def test_all_cells_of_a_resolution_are_found(spark):
    rng = random.Random(2)
    spread = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(120_000)]
    cells = h3.with_cell(points(spark, spread), "lat", "lng", 2)
    assert cells.select("cell").distinct().count() == 2 + 120 * 7**2


def test_points_without_coordinates(spark):
    rows = points(spark, [(None, 1.0), (1.0, None), (90.0, 180.0), (-90.0, -180.0)])
    found = h3.with_outline(h3.with_cell(rows, "lat", "lng", 8), "lat", "lng", 8).collect()
    assert [r.cell is None for r in found] == [r.vertices is None for r in found] == [True, True, False, False]


@pytest.mark.parametrize("place", [(38.9, -77.0), (64.70000012793487, 10.53619907546767), (39.1, 122.3), "edge"])
def test_outlines_fit_together(spark, place):
    """Neighbouring cells share corners, at ordinary places, at a pentagon and across the edge of two faces."""
    if place == "edge":
        (a, _, _), (b, _, _) = h3.frames()[2], h3.frames()[7]
        x, y, z = (p + q for p, q in zip(a, b))
        place = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
    rng = random.Random(3)
    near = [(place[0] + rng.gauss(0, 0.012), place[1] + rng.gauss(0, 0.02)) for _ in range(3000)]
    cells = (h3.with_outline(h3.with_cell(points(spark, near), "lat", "lng", 8), "lat", "lng", 8)
             .groupBy("cell").agg(F.collect_set("vertices").alias("outlines"), F.collect_list(F.struct("lat", "lng")).alias("inside")).collect())
    assert all(len(c.outlines) == 1 for c in cells)
    shared = {}
    for c in cells:
        corners = c.outlines[0]
        assert len(corners) == (5 if c.cell in ("8808000001fffff", "8830000001fffff") else 6)
        for v in corners:
            shared.setdefault((round(v.lat, 4), round(v.lng, 4)), set()).add(c.cell)
        for p in c.inside:
            sides = [(b.lng - a.lng) * (p.lat - a.lat) - (b.lat - a.lat) * (p.lng - a.lng) for a, b in zip(corners, corners[1:] + corners[:1])]
            assert min(sides) > -2e-7
    assert max(map(len, shared.values())) == 3
    assert sum(len(s) == 3 for s in shared.values()) > 0.3 * len(shared)


def test_hotspots_count_every_recent_place(spark, sf0001):
    from blotter.plans import jobs
    cells = jobs.hotspot_cells_h3(spark, sf0001).collect()
    plain = {r.window: r.n for r in jobs.hex_hotspots(spark, sf0001).groupBy("window").agg(F.sum("count").alias("n")).collect()}
    assert {w: sum(r["count"] for r in cells if r.window == w) for w in plain} == plain
    month = {r.cell: r["count"] for r in cells if r.window == 30}
    assert len({(r.window, r.cell) for r in cells}) == len(cells)
    assert all(r["count"] <= month[r.cell] for r in cells) and all(len(r.cell) == 15 and len(r.vertices) == 6 for r in cells)
