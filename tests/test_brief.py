"""Daily brief on made-up fact rows: baselines, signals and their boundaries."""

import datetime as dt

from blotter.operators import brief
from tests import factories as fx

D = dt.date(2026, 12, 30)


def _rows(spec):
    """spec: list of (date, jurisdiction, category, count)."""
    out, n = [], 0
    for day, jur, cat, count in spec:
        for _ in range(count):
            n += 1
            out.append({"incident_key": f"{jur}-{n}", "jurisdiction": jur, "offense_category": cat,
                        "occurred_at": dt.datetime.combine(day, dt.time(9, 0))})
    return out


def _signals(spark, spec):
    fct = fx.facts(spark, _rows(spec))
    return {(r.jurisdiction, r.offense_category): r for r in
            brief.anomaly_signals(brief.day_slices(fct, fx.AS_OF)).collect() if r.day == D}


def test_lull_at_exact_baseline_three_and_no_signal_below(spark):
    prior = [(D - dt.timedelta(days=7 * k), "moco", "property", 3) for k in range(1, 9)]
    thin = [(D - dt.timedelta(days=7 * k), "dc", "vehicle", 3 if k > 1 else 2) for k in range(1, 9)]
    today = [(D, "dc", "vehicle", 50), (D, "pgc", "other", 1)]
    sig = _signals(spark, prior + thin + today)
    lull = sig[("moco", "property")]
    assert (lull["count"], lull.baseline, lull.ratio, lull.direction) == (0, 3.0, 0.0, "lull")
    assert ("dc", "vehicle") not in sig


def test_spike_and_lull_thresholds_are_inclusive(spark):
    def base(jur):
        return [(D - dt.timedelta(days=7 * k), jur, "violent", 4) for k in range(1, 9)]

    spec = base("moco") + base("dc") + base("pgc") + [(D, "moco", "violent", 6), (D, "dc", "violent", 2),
                                                        (D, "pgc", "violent", 5)]
    sig = _signals(spark, spec)
    assert sig[("moco", "violent")].direction == "spike" and sig[("moco", "violent")].ratio == 1.5
    assert sig[("dc", "violent")].direction == "lull" and sig[("dc", "violent")].ratio == 0.5
    assert ("pgc", "violent") not in sig
    assert [sig[k].rank for k in sorted(sig)] and {sig[k].rank for k in sig} == {1, 2}


def test_overall_mean_skips_empty_days_but_slice_baseline_counts_them(spark):
    spec = [(D - dt.timedelta(days=7), "moco", "property", 24), (D, "dc", "other", 1)]
    fct = fx.facts(spark, _rows(spec))
    slices = brief.day_slices(fct, fx.AS_OF)
    base = {r.day: r for r in brief.weekday_baseline(slices).collect()}
    assert base[D].trailing_avg == 24.0 and base[D].mood == "quieter than typical"
    sig = {(r.jurisdiction, r.offense_category): r for r in brief.anomaly_signals(slices).collect() if r.day == D}
    assert sig[("moco", "property")].baseline == 3.0


def test_latest_day_ignores_rows_after_as_of_but_counts_them_on_that_day(spark):
    rows = [{"incident_key": "moco-1", "occurred_at": "2026-12-31T08:00:00"},
            {"incident_key": "moco-2", "occurred_at": "2026-12-31T20:00:00"},
            {"incident_key": "moco-3", "occurred_at": "2027-01-02T08:00:00"},
            {"incident_key": "moco-4", "occurred_at": "2026-12-30T08:00:00"}]
    slices = brief.day_slices(fx.facts(spark, rows), fx.AS_OF)
    (r,) = brief.latest_day_totals(slices).collect()
    assert (r.day, r.total, r.prev_day_total) == (dt.date(2026, 12, 31), 2, 1)


def test_empty_fact_table_gives_no_brief_day(spark):
    slices = brief.day_slices(fx.facts(spark, []), fx.AS_OF)
    assert brief.latest_day_totals(slices).count() == 0
    assert brief.fortnight_series(slices).count() == 0


def test_bullets_format_numbers_like_the_brief(spark):
    spec = [(D - dt.timedelta(days=7 * k), "moco", "homicide", 2) for k in range(1, 3)]
    spec += [(D, "moco", "homicide", 1), (D, "dc", "property", 1234)]
    lines = [r.text for r in sorted(brief.brief_bullets(brief.day_slices(fx.facts(spark, _rows(spec)), fx.AS_OF),
                                                        fx.jurisdictions(spark)).collect(),
                                    key=lambda r: r.position) if r.day == D]
    assert lines[0].startswith("1,235 incidents were reported on Wednesday, December 30, higher than typical "
                               "for a Wednesday (average 2 over the prior 8 weeks).")
    assert lines[1] == "The most common category was Property Crime (1,234 of 1,235 incidents)."
    assert lines[2] == "Capital: 1,234 reported incidents."
    assert "1 homicide reported." in lines


def test_notable_keeps_six_most_serious_per_day(spark):
    rows = [{"incident_key": f"moco-{i}", "severity_weight": i % 10 + 1,
             "occurred_at": dt.datetime(2026, 12, 1, i % 24)} for i in range(20)]
    out = brief.notable_incidents(fx.facts(spark, rows)).collect()
    assert len(out) == 6
    assert sorted((r.severity_weight for r in out), reverse=True) == [10, 10, 9, 9, 8, 8]
