"""Parsing and classification edge cases on made-up raw rows."""

import datetime as dt

from blotter.operators import normalize
from tests import factories as fx


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_lenient_parsing(spark):
    moco = fx.raw_rows(spark, "moco", [
        {"incident_id": "1", "start_date": "2024", "victims": "1.6", "latitude": "38.9", "longitude": "0"},
        {"incident_id": "2", "start_date": "n/a", "victims": "2.5", "latitude": "", "longitude": "abc"},
        {"incident_id": "3", "start_date": "2024-01-05T21:00:00.000", "victims": "1.0"},
    ])
    rows = {r.incident_key: r for r in normalize.normalize_moco(moco, fx.AS_OF).collect()}
    assert rows["moco-1"].occurred_at is None
    assert rows["moco-1"].victims == 2
    assert rows["moco-1"].latitude == 38.9 and rows["moco-1"].longitude is None
    assert rows["moco-2"].victims == 2 and rows["moco-2"].latitude is None and rows["moco-2"].longitude is None
    assert rows["moco-3"].occurred_at == dt.datetime(2024, 1, 5, 21)


def test_epoch_text_with_fraction_and_overflow(spark):
    dc = fx.raw_rows(spark, "dc", [
        {"CCN": "1", "REPORT_DAT": "1700000000000.0", "START_DATE": "99999999999999999", "OFFENSE": "ROBBERY"},
    ])
    r = _one(normalize.normalize_dc(dc, fx.offense_map(spark), fx.AS_OF))
    assert r.reported_at == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert r.occurred_at is None
    assert (r.offense_category, r.severity_weight) == ("violent", 7)


def test_dc_lookup_is_exact(spark):
    dc = fx.raw_rows(spark, "dc", [{"CCN": "1", "OFFENSE": "robbery"}, {"CCN": "2", "OFFENSE": "ROBBERY "},
                                   {"CCN": "3", "OFFENSE": None}])
    rows = normalize.normalize_dc(dc, fx.offense_map(spark), fx.AS_OF).collect()
    assert {(r.offense_category, r.severity_weight) for r in rows} == {("other", 1)}


def test_moco_classifies_on_crimename2_only(spark):
    moco = fx.raw_rows(spark, "moco", [{"incident_id": "1", "crimename2": None, "crimename3": "ROBBERY"}])
    r = _one(normalize.normalize_moco(moco, fx.AS_OF))
    assert r.offense_raw == "ROBBERY"
    assert (r.offense_category, r.severity_weight) == ("other", 1)


def test_fraud_and_auto_stolen_differ_by_feed(spark):
    moco = fx.raw_rows(spark, "moco", [{"incident_id": "1", "crimename2": "Fraud"},
                                       {"incident_id": "2", "crimename2": "AUTO, STOLEN"}])
    pgc = fx.raw_rows(spark, "pgc", [{"id": "1", "offense": "FRAUD"}, {"id": "2", "offense": "AUTO, STOLEN"}])
    ffx = fx.raw_rows(spark, "fairfax", [{"IncidentNumber": "1", "Category": "FRAUD"},
                                         {"IncidentNumber": "2", "Category": "AUTO, STOLEN"}])
    pwc = fx.raw_rows(spark, "pwc", [{"CaseNo": "1", "IBRCode": "FRAUD"}, {"CaseNo": "2", "IBRCode": "AUTO, STOLEN"}])
    got = {}
    for df in (normalize.normalize_moco(moco, fx.AS_OF), normalize.normalize_pgc(pgc, fx.AS_OF),
               normalize.normalize_fairfax(ffx, fx.AS_OF), normalize.normalize_pwc(pwc, fx.AS_OF)):
        for r in df.collect():
            got[r.incident_key] = (r.offense_category, r.severity_weight)
    assert got["moco-1"] == ("property", 1) and got["pgc-1"] == ("property", 1)
    assert got["fairfax-1"] == ("property", 3) and got["pwc-1"] == ("property", 3)
    assert got["moco-2"] == ("property", 1) and got["pgc-2"] == ("vehicle", 4)
    assert got["fairfax-2"] == ("property", 4) and got["pwc-2"] == ("property", 4)


def test_simple_assault_contains_aggravated(spark):
    ffx = fx.raw_rows(spark, "fairfax", [{"IncidentNumber": "  9 ",
                                          "ViolationCodeReference_Descript": "ASSAULT - SIMPLE, NOT AGGRAVATED (13B)",
                                          "DISTRICT": "MOUNT VERNON"}])
    r = _one(normalize.normalize_fairfax(ffx, fx.AS_OF))
    assert r.incident_key == "fairfax-9"
    assert (r.offense_category, r.severity_weight) == ("violent", 8)
    assert r.area_name == "Mount vernon District"


def test_pwc_blank_case_dropped_null_case_falls_back(spark):
    pwc = fx.raw_rows(spark, "pwc", [{"CaseNo": "  ", "InstanceID": "11"}, {"CaseNo": None, "InstanceID": "12"},
                                     {"CaseNo": None, "InstanceID": None}])
    kept = normalize.typed_feed_rows({"pwc": pwc}, fx.offense_map(spark), fx.AS_OF).collect()
    assert [r.incident_key for r in kept] == ["pwc-12"]
    dropped = {(r.reason, r.dropped) for r in normalize.dropped_raw_rows({"pwc": pwc}, fx.offense_map(spark),
                                                                          fx.AS_OF).collect()}
    assert dropped == {("blank_id", 1), ("null_id", 1)}
