"""Site export: six JSON-lines datasets with explicit nulls, swapped in by a marker."""

import datetime as dt
import json
import os

from blotter.operators import brief
from blotter.plans import export
from tests import factories as fx


def test_export_writes_six_datasets_with_explicit_nulls(spark, scratch):
    rows = [{"incident_key": "dc-1", "jurisdiction": "dc", "occurred_at": "2026-12-30T10:00:00",
             "latitude": 38.9, "longitude": -77.0, "offense_raw": "ROBBERY", "offense_category": "violent",
             "severity_weight": 7, "method": "GUN"},
            {"incident_key": "moco-2", "occurred_at": "2026-12-31T09:00:00"}]
    out = export.export_site_data(spark, fx.facts(spark, rows), fx.jurisdictions(spark), fx.AS_OF, scratch)
    lines = {r.dataset: r.lines for r in out.collect()}
    assert set(lines) == set(export.DATASETS)
    assert lines["summary"] == 1 and lines["digest"] == 1 and lines["incidents"] == 2
    folder = export.current_export(spark, scratch)
    parts = [os.path.join(folder, "incidents", f) for f in os.listdir(os.path.join(folder, "incidents"))
             if f.endswith(".json")]
    records = [json.loads(line) for p in parts for line in open(p)]
    moco = next(r for r in records if r["incident_key"] == "moco-2")
    assert "block_address" in moco and moco["block_address"] is None
    digest = json.loads(open(next(os.path.join(folder, "digest", f) for f in os.listdir(os.path.join(folder, "digest"))
                                  if f.endswith(".json"))).readline())
    assert digest["latest_day"] == "2026-12-31" and digest["total"] == 1
    assert digest["bullets"][0].startswith("1 incidents were reported on Thursday, December 31")


def test_digest_holds_every_list_of_the_latest_day(spark):
    day = dt.datetime(2026, 12, 31, 9)
    usual = [{"offense_category": "violent", "occurred_at": day - dt.timedelta(days=7 * k)} for k in range(1, 9) for _ in range(4)]
    today = [{"offense_category": "violent", "occurred_at": day} for _ in range(8)]
    today += [{"jurisdiction": "dc", "offense_category": "property", "occurred_at": day, "severity_weight": 5} for _ in range(2)]
    today += [{"jurisdiction": "dc", "offense_category": "homicide", "occurred_at": day, "severity_weight": 10, "method": "KNIFE"}]
    fct = fx.facts(spark, usual + today)
    digest = export.daily_digest(fct, brief.day_slices(fct, fx.AS_OF), fx.jurisdictions(spark), fx.AS_OF).collect()
    assert len(digest) == 1
    digest = digest[0].asDict(recursive=True)

    assert (digest["latest_day"], digest["total"], digest["prev_day_total"]) == ("2026-12-31", 11, 0)
    assert digest["trailing_avg_same_weekday"] == 4.0
    assert [(r["name"], r["count"]) for r in digest["by_jurisdiction"]] == [("moco", 8), ("dc", 3)]
    assert [(r["name"], r["count"]) for r in digest["by_category"]] == [("violent", 8), ("property", 2), ("homicide", 1)]
    assert [r["severity_weight"] for r in digest["notable"]] == [10, 5, 5, 1, 1, 1]
    assert digest["notable"][0]["offense_category"] == "homicide" and digest["notable"][0]["method"] == "KNIFE"
    # Days without incidents are left out.
    assert [(r["date"], r["count"]) for r in digest["last14"]] == [("2026-12-24", 4), ("2026-12-31", 11)]
    assert [(r["jurisdiction"], r["offense_category"], r["count"], r["baseline"], r["ratio"], r["direction"])
            for r in digest["signals"]] == [("moco", "violent", 8, 4.0, 2.0, "spike")]
    assert digest["bullets"][0].startswith("11 incidents were reported on Thursday, December 31")
    assert any("homicide" in line.lower() for line in digest["bullets"])
