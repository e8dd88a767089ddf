"""Queries without reference SQL, checked against plain-Python versions on made-up rows."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from blotter.operators import geo, metrics, quality
from tests import factories as fx


def test_hex_boundaries_match_python_geometry(spark):
    cells = spark.createDataFrame([(0, 0), (3, -2), (-7, 11), (40, -38)], "hex_q bigint, hex_r bigint")
    got = {(r.hex_q, r.hex_r): [(v.lat, v.lng) for v in r.vertices] for r in geo.hex_boundaries(cells).collect()}
    s = geo.EDGE_KM
    for (q, r), verts in got.items():
        cx, cy = s * math.sqrt(3) * (q + r / 2), 1.5 * s * r
        want = []
        for i in range(6):
            a = math.radians(60 * i - 30)
            want.append((round((cy + s * math.sin(a)) / geo.KM_PER_DEG_LAT + geo.ORIGIN_LAT, 5),
                         round((cx + s * math.cos(a)) / geo.KM_PER_DEG_LON + geo.ORIGIN_LON, 5)))
        assert verts == want


def test_parity_diff_matches_python(spark):
    left_rows = [{"incident_key": "moco-1", "offense_category": "violent", "occurred_at": "2026-12-01T10:00:00"},
                 {"incident_key": "moco-2", "offense_category": "violent", "occurred_at": "2026-12-02T10:00:00"},
                 {"incident_key": "dc-3", "jurisdiction": "dc", "offense_category": "property",
                  "occurred_at": "2026-12-03T10:00:00"}]
    right_rows = left_rows[:1] + [{"incident_key": "moco-1", "offense_category": "other"}]
    got = {r.metric: (r.left_value, r.right_value)
           for r in quality.build_parity_diff(fx.facts(spark, left_rows), fx.facts(spark, right_rows)).collect()}

    def metrics_of(rows):
        m = {"rows": str(len(rows)), "distinct_keys": str(len({r["incident_key"] for r in rows}))}
        times = [r["occurred_at"] for r in rows if r.get("occurred_at")]
        m["min_occurred_at"] = min(times) if times else None
        m["max_occurred_at"] = max(times) if times else None
        for (j, c), n in Counter((r.get("jurisdiction", "moco"), r["offense_category"]) for r in rows).items():
            m[f"count:{j}:{c}"] = str(n)
        return m

    lm, rm = metrics_of(left_rows), metrics_of(right_rows)
    want = {}
    for k in set(lm) | set(rm):
        zero = "0" if k.startswith("count:") else None
        a, b = lm.get(k, zero), rm.get(k, zero)
        if a != b:
            want[k] = (a, b)
    assert got == want
    assert quality.build_parity_diff(fx.facts(spark, left_rows), fx.facts(spark, left_rows)).count() == 0


def test_daily_counts_roll_up_to_the_fact_rows(spark):
    rows = [{"incident_key": f"moco-{i}", "area_name": [None, "A", "a", "A "][i % 4],
             "offense_category": ["violent", "other"][i % 2], "severity_weight": i % 10 + 1,
             "occurred_at": None if i % 7 == 0 else dt.datetime(2026, 12, 1 + i % 5, i % 24)} for i in range(80)]
    counts = metrics.daily_counts(fx.facts(spark, rows))
    agg = counts.agg(F.sum("incident_count"), F.sum("severity_sum")).first()
    timed = [r for r in rows if r["occurred_at"] is not None]
    assert agg[0] == len(timed) and agg[1] == sum(r["severity_weight"] for r in timed)
    want = Counter((r["area_name"], r["offense_category"], r["occurred_at"].date()) for r in timed)
    got = {(r.area_name, r.offense_category, r.occurred_date): r.incident_count for r in counts.collect()}
    assert got == dict(want)


def test_quality_checks_find_seeded_defects(spark):
    rows = [{"incident_key": "moco-1", "latitude": 38.9, "longitude": -77.0, "occurred_at": "2026-12-01T00:00:00"},
            {"incident_key": "moco-1", "latitude": 10.0, "offense_category": "weird", "severity_weight": 11},
            {"incident_key": "x-3", "jurisdiction": "x", "longitude": -10.0, "occurred_at": "2026-12-01T00:00:00"}]
    got = {r.check: r.violations for r in quality.incident_quality_checks(fx.facts(spark, rows)).collect()}
    assert got == {"duplicate_key": 1, "null_incident_key": 0, "null_jurisdiction": 0,
                   "null_source_incident_id": 0, "null_offense_category": 0, "null_severity_weight": 0,
                   "null_loaded_at": 0, "null_occurred_at": 1, "bad_jurisdiction": 1, "bad_category": 1,
                   "bad_severity": 1, "coords_outside_box": 2}
