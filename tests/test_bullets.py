"""The brief's lines for every day, against a plain-Python formatter of the same facts."""

from collections import defaultdict

from blotter.functions.labels import CATEGORY_LABELS
from blotter.operators import brief
from blotter.plans import jobs
from blotter.sources import raw


def test_bullets_match_python_formatting(spark, sf001):
    fct = jobs.incidents(spark, sf001)
    slices = brief.day_slices(fct, jobs.AS_OF)
    labels = {r.jurisdiction: r.label for r in raw.read_table(spark, sf001, "jurisdictions").collect()}
    base = {r.day: r for r in brief.weekday_baseline(slices).collect()}
    facts = {r.day: r for r in brief.brief_facts(slices).collect()}
    jur = defaultdict(list)
    for r in brief.day_breakdowns(slices).collect():
        if r.kind == "jurisdiction":
            jur[r.day].append(r)
    sig = defaultdict(list)
    for r in brief.anomaly_signals(slices).collect():
        sig[r.day].append(r)

    want = {}
    for day, b in base.items():
        f = facts[day]
        d = f"{day:%A, %B} {day.day}"
        if b.trailing_avg:
            lines = [f"{b.total:,} incidents were reported on {d}, {b.mood} for a {day:%A} "
                     f"(average {b.trailing_avg:.0f} over the prior 8 weeks)."]
        else:
            lines = [f"{b.total:,} incidents were reported on {d}."]
        lines.append(f"The most common category was {CATEGORY_LABELS.get(f.top_category, f.top_category)} "
                     f"({f.top_count:,} of {f.total:,} incidents).")
        for r in sorted(jur[day], key=lambda r: r.rank):
            lines.append(f"{labels.get(r.name, r.name)}: {r['count']:,} reported incidents.")
        if f.homicides:
            lines.append(f"{f.homicides} homicide{'s' if f.homicides != 1 else ''} reported.")
        for s in sorted(sig[day], key=lambda s: s.rank)[:3]:
            cat = CATEGORY_LABELS.get(s.offense_category, s.offense_category)
            where = labels.get(s.jurisdiction, s.jurisdiction)
            tail = f"({s['count']} vs an average of {s.baseline:.0f})."
            if s.direction == "spike":
                lines.append(f"Signal: {cat} in {where} ran {s.ratio:.1f}x its typical {day:%A} {tail}")
            else:
                lines.append(f"Signal: {cat} in {where} came in well under its typical {day:%A} {tail}")
        want[day] = lines

    got = defaultdict(list)
    for r in sorted(brief.brief_bullets(slices, raw.read_table(spark, sf001, "jurisdictions")).collect(),
                    key=lambda r: (r.day, r.position)):
        got[r.day].append(r.text)
    assert dict(got) == want
