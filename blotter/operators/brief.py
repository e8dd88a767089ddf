"""The daily brief, for every day at once.

The brief compares a day with its own history: totals, the same weekday over
the prior eight weeks, per-slice spikes and lulls, the most serious incidents
and plain-English lines. Instead of computing one day at a time, every
operator here produces rows for all days in one pass.

Everything starts from one aggregate of the fact table per (date,
jurisdiction, category), so fact rows are scanned once and shuffled only in
partially aggregated form. Windows run over these small daily aggregates,
never over fact rows, except ``notable_incidents`` whose per-day top-6 Spark
plans as a partial group limit before the shuffle (a hot day cannot pile all
its rows into one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import labels as L
from blotter.functions import numeric as N
from blotter.functions import parse as P

BASELINE_WEEKS = 8
SIGNAL_MIN_BASELINE = 3.0
SIGNAL_HIGH = 1.5
SIGNAL_LOW = 0.5
MOOD_HIGH = 1.15
MOOD_LOW = 0.85
NOTABLE_PER_DAY = 6


def day_slices(fct: DataFrame, as_of=None) -> DataFrame:
    """Row counts per (day, jurisdiction, offense_category); NULL times excluded.

    ``until_as_of`` counts the rows at or before ``as_of`` (all rows when it is
    None), which is what locates the brief's latest day. This small aggregate
    is the one input of every per-day operator below.
    """
    until = F.count(F.lit(1)) if as_of is None else F.count_if(F.col("occurred_at") <= P.timestamp_literal(as_of))
    return (fct.where(F.col("occurred_at").isNotNull())
               .groupBy(F.to_date("occurred_at").alias("day"), "jurisdiction", "offense_category")
               .agg(F.count(F.lit(1)).alias("count"), until.alias("until_as_of")))


def day_totals(slices: DataFrame) -> DataFrame:
    return slices.groupBy("day").agg(F.sum("count").cast("long").alias("total"))


def latest_day(slices: DataFrame) -> DataFrame:
    """One row ``day``: the greatest occurred date with a row at or before as_of (no row if none)."""
    return (slices.where(F.col("until_as_of") > 0)
                  .agg(F.max("day").alias("day"))
                  .where(F.col("day").isNotNull()))


def latest_day_totals(slices: DataFrame) -> DataFrame:
    """The brief's day with its total and the previous day's total."""
    totals = day_totals(slices).withColumnRenamed("day", "d")
    day = latest_day(slices)
    window = totals.join(day, (totals.d >= F.date_sub(day.day, 1)) & (totals.d <= day.day), "right")
    return (window.groupBy("day")
                  .agg(F.coalesce(F.sum(F.when(F.col("d") == F.col("day"), F.col("total"))), F.lit(0))
                        .cast("long").alias("total"),
                       F.coalesce(F.sum(F.when(F.col("d") == F.date_sub(F.col("day"), 1), F.col("total"))),
                                  F.lit(0)).cast("long").alias("prev_day_total")))


def _mood(total: Column, avg: Column) -> Column:
    ratio = total / avg
    return (F.when(avg.isNull(), F.lit(None).cast("string"))
             .when(ratio > MOOD_HIGH, "higher than typical")
             .when(ratio < MOOD_LOW, "quieter than typical")
             .otherwise("in the typical range"))


def weekday_baseline(slices: DataFrame) -> DataFrame:
    """Per date with rows: the mean total of the prior 8 same weekdays that had rows.

    A range window over the small per-day totals, partitioned by weekday.
    """
    totals = day_totals(slices)
    w = (Window.partitionBy(F.dayofweek("day"))
               .orderBy(F.unix_date("day"))
               .rangeBetween(-7 * BASELINE_WEEKS, -7))
    avg = F.avg(F.col("total").cast("double")).over(w)
    return (totals.withColumn("trailing_avg", avg)
                  .select("day", "total", "trailing_avg",
                          N.round_half_even(F.col("trailing_avg"), 1).alias("trailing_avg_rounded"),
                          _mood(F.col("total"), F.col("trailing_avg")).alias("mood")))


def anomaly_signals(slices: DataFrame) -> DataFrame:
    """Spikes and lulls per (day, jurisdiction, category) against 8 prior same weekdays."""
    return signals_from_slices(slices)


def signals_from_slices(slices: DataFrame) -> DataFrame:
    """Signals from per-(day, jurisdiction, offense_category) counts (column ``count``).

    Each slice count is sent forward to the 8 dates it is a baseline for
    (``explode`` of 8 offsets), summed per target date, and kept for dates
    that have rows. Empty prior days count as zero (the sum is divided by 8)
    and a slice with no rows on the day itself counts 0 (a lull).
    """
    days = slices.select("day").distinct()
    slices = slices.select("day", "jurisdiction", "offense_category", "count")
    forward = (slices.select(F.explode(F.sequence(F.lit(1), F.lit(BASELINE_WEEKS))).alias("k"),
                             "day", "jurisdiction", "offense_category", "count")
                     .groupBy(F.date_add("day", F.col("k") * 7).alias("day"), "jurisdiction", "offense_category")
                     .agg(F.sum("count").alias("prior")))
    base = forward.join(days, "day", "left_semi")
    today = slices.withColumnRenamed("count", "today")
    joined = base.join(today, ["day", "jurisdiction", "offense_category"], "left")
    baseline = F.col("prior") / float(BASELINE_WEEKS)
    count = F.coalesce(F.col("today"), F.lit(0)).cast("long")
    ratio = count / baseline
    sig = (joined.withColumn("baseline_raw", baseline)
                 .withColumn("count", count)
                 .withColumn("ratio_raw", ratio)
                 .where((F.col("baseline_raw") >= SIGNAL_MIN_BASELINE)
                        & ((F.col("ratio_raw") >= SIGNAL_HIGH) | (F.col("ratio_raw") <= SIGNAL_LOW)))
                 .select("day", "jurisdiction", "offense_category", "count",
                         N.round_half_even(F.col("baseline_raw"), 1).alias("baseline"),
                         N.round_half_even(F.col("ratio_raw"), 2).alias("ratio"),
                         F.when(F.col("ratio_raw") >= SIGNAL_HIGH, "spike").otherwise("lull").alias("direction")))
    w = Window.partitionBy("day").orderBy(F.abs(F.col("ratio") - 1).desc(), "jurisdiction", "offense_category")
    return sig.withColumn("rank", F.row_number().over(w))


def day_breakdowns(slices: DataFrame) -> DataFrame:
    """Per day, counts by jurisdiction and by category, ranked largest first."""
    by_jur = (slices.groupBy("day", F.col("jurisdiction").alias("name")).agg(F.sum("count").alias("count"))
                    .withColumn("kind", F.lit("jurisdiction")))
    by_cat = (slices.groupBy("day", F.col("offense_category").alias("name")).agg(F.sum("count").alias("count"))
                    .withColumn("kind", F.lit("category")))
    w = Window.partitionBy("day", "kind").orderBy(F.col("count").desc(), "name")
    return (by_jur.unionByName(by_cat)
                  .select("day", "kind", "name", F.col("count").cast("long").alias("count"))
                  .withColumn("rank", F.row_number().over(w)))


def notable_incidents(fct: DataFrame, per_day: int = NOTABLE_PER_DAY) -> DataFrame:
    """The most serious incidents of each day: severity, then time, both descending."""
    w = (Window.partitionBy(F.to_date("occurred_at"))
               .orderBy(F.col("severity_weight").desc(), F.col("occurred_at").desc(), "incident_key"))
    return (fct.where(F.col("occurred_at").isNotNull())
               .withColumn("rank", F.row_number().over(w))
               .where(F.col("rank") <= per_day)
               .select(F.to_date("occurred_at").alias("day"), "rank", "incident_key", "jurisdiction",
                       "offense_category", "offense_raw", "method", "block_address", "area_name",
                       P.iso_text("occurred_at").alias("occurred_at"), "severity_weight"))


def fortnight_series(slices: DataFrame) -> DataFrame:
    """Daily totals for the 14 days ending on the brief's day, with mean and peak."""
    totals = day_totals(slices).withColumnRenamed("day", "date")
    day = latest_day(slices)
    rows = totals.join(day, (totals.date >= F.date_sub(day.day, 13)) & (totals.date <= day.day), "inner")
    stats = rows.groupBy("day").agg(
        F.avg(F.col("total").cast("double")).alias("mean"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("date") == F.col("day"), F.col("total"))).alias("last"),
        F.min_by("date", F.struct((-F.col("total")).alias("neg"), F.col("date"))).alias("peak"),
    )
    last_vs = (F.when(F.col("last") > F.col("mean") * 1.1, "above")
                .when(F.col("last") < F.col("mean") * 0.9, "below").otherwise("near"))
    peak = F.when((F.col("n") >= 7) & (F.col("peak") != F.col("day")), F.col("peak"))
    return (rows.join(stats, "day")
                .select("date", F.col("total").alias("count"), "mean",
                        last_vs.alias("last_vs_mean"), peak.alias("peak_date")))


def _category_ranks(slices: DataFrame) -> DataFrame:
    per = slices.groupBy("day", "offense_category").agg(F.sum("count").cast("long").alias("count"))
    w = Window.partitionBy("day").orderBy(F.col("count").desc(), "offense_category")
    return per.withColumn("pos", F.row_number().over(w))


def brief_facts(slices: DataFrame) -> DataFrame:
    """Per day: top and runner-up category, homicides, pgc absence and geography."""
    cats = (_category_ranks(slices).groupBy("day").agg(
        F.sum("count").cast("long").alias("total"),
        F.max(F.when(F.col("pos") == 1, F.col("offense_category"))).alias("top_category"),
        F.max(F.when(F.col("pos") == 1, F.col("count"))).alias("top_count"),
        F.max(F.when(F.col("pos") == 2, F.col("offense_category"))).alias("runner_up"),
        F.max(F.when(F.col("pos") == 2, F.col("count"))).alias("runner_up_count"),
        F.coalesce(F.sum(F.when(F.col("offense_category") == "homicide", F.col("count"))), F.lit(0))
         .cast("long").alias("homicides")))
    jurs = (slices.groupBy("day", "jurisdiction").agg(F.sum("count").alias("count"))
                  .groupBy("day").agg(
                      F.count(F.lit(1)).cast("int").alias("jurisdictions"),
                      F.max("count").alias("jmax"), F.min("count").alias("jmin"),
                      (F.count_if(F.col("jurisdiction") == "pgc") == 0).alias("pgc_absent")))
    geography = (F.when(F.col("jurisdictions") == 1, "single")
                  .when(F.col("jmax") >= F.greatest(F.col("jmin"), F.lit(1)) * 2, "lopsided")
                  .otherwise("even"))
    return (cats.join(jurs, "day")
                .select("day", "total", "top_category", "top_count", "runner_up", "runner_up_count",
                        (F.col("top_count") / F.col("total") * 100).alias("top_share_pct"),
                        "homicides", "pgc_absent", "jurisdictions", geography.alias("geography")))


def category_intensity(slices: DataFrame) -> DataFrame:
    """Each day's category counts relative to that day's largest category."""
    per = slices.groupBy("day", "offense_category").agg(F.sum("count").cast("long").alias("count"))
    intensity = F.col("count") / F.max("count").over(Window.partitionBy("day"))
    return (per.withColumn("intensity", intensity)
               .withColumn("bar_pct", F.greatest(F.lit(6), N.round_half_even(F.col("intensity") * 100, 0)
                                                 .cast("int"))))


def day_leaders(breakdowns: DataFrame, signals: DataFrame,
                top_jurisdictions: int = 4, top_categories: int = 5, top_signals: int = 4) -> DataFrame:
    """Per day, the leading jurisdictions, categories and signals for the share card."""
    kinds = breakdowns.where(((F.col("kind") == "jurisdiction") & (F.col("rank") <= top_jurisdictions))
                             | ((F.col("kind") == "category") & (F.col("rank") <= top_categories)))
    sig = (signals.where(F.col("rank") <= top_signals)
                  .select("day", F.lit("signal").alias("kind"), "rank",
                          F.concat_ws("/", "jurisdiction", "offense_category").alias("name"), "count"))
    return kinds.select("day", "kind", "rank", "name", "count").unionByName(sig)


def brief_bullets(slices: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """The brief's ordered plain-English lines, for every day with rows.

    Lines: (1) total and mood, (2) top category, (3) one per jurisdiction by
    rank, (4) homicides if any, (5) up to three signals by rank.
    """
    jl = jurisdictions.select(F.col("jurisdiction").alias("jcode"), F.col("label").alias("jlabel"))
    base = weekday_baseline(slices)
    breakdowns = day_breakdowns(slices)
    facts = brief_facts(slices)
    signals = anomaly_signals(slices).where(F.col("rank") <= 3)
    weekday = F.date_format("day", "EEEE")
    day_text = F.date_format("day", "EEEE, MMMM d")

    line1 = (base.select("day", F.lit(1).alias("group"), F.lit(0).alias("sub"), F.when(
        F.col("trailing_avg").isNotNull(),
        F.concat(N.with_commas(F.col("total")), F.lit(" incidents were reported on "), day_text, F.lit(", "),
                 F.col("mood"), F.lit(" for a "), weekday, F.lit(" (average "),
                 N.format_fixed(F.col("trailing_avg"), 0), F.lit(" over the prior 8 weeks).")))
        .otherwise(F.concat(N.with_commas(F.col("total")), F.lit(" incidents were reported on "), day_text,
                            F.lit("."))).alias("text")))
    line2 = facts.select("day", F.lit(2).alias("group"), F.lit(0).alias("sub"), F.concat(
        F.lit("The most common category was "), L.category_label("top_category"), F.lit(" ("),
        N.with_commas(F.col("top_count")), F.lit(" of "), N.with_commas(F.col("total")),
        F.lit(" incidents).")).alias("text"))
    jur_rows = (breakdowns.where(F.col("kind") == "jurisdiction")
                          .join(jl, F.col("name") == F.col("jcode"), "left"))
    line3 = jur_rows.select("day", F.lit(3).alias("group"), F.col("rank").alias("sub"), F.concat(
        L.jurisdiction_label(F.col("name"), F.col("jlabel")), F.lit(": "), N.with_commas(F.col("count")),
        F.lit(" reported incidents.")).alias("text"))
    line4 = facts.where(F.col("homicides") > 0).select("day", F.lit(4).alias("group"), F.lit(0).alias("sub"),
        F.concat(F.col("homicides").cast("string"), F.lit(" homicide"),
                 F.when(F.col("homicides") != 1, "s").otherwise(""), F.lit(" reported.")).alias("text"))
    sig = signals.join(jl, F.col("jurisdiction") == F.col("jcode"), "left")
    cat = L.category_label("offense_category")
    jur = L.jurisdiction_label(F.col("jurisdiction"), F.col("jlabel"))
    tail = F.concat(F.lit(" ("), F.col("count").cast("string"), F.lit(" vs an average of "),
                    N.format_fixed(F.col("baseline"), 0), F.lit(")."))
    line5 = sig.select("day", F.lit(5).alias("group"), F.col("rank").alias("sub"), F.when(
        F.col("direction") == "spike",
        F.concat(F.lit("Signal: "), cat, F.lit(" in "), jur, F.lit(" ran "), N.format_fixed(F.col("ratio"), 1),
                 F.lit("x its typical "), weekday, tail))
        .otherwise(F.concat(F.lit("Signal: "), cat, F.lit(" in "), jur, F.lit(" came in well under its typical "),
                            weekday, tail)).alias("text"))
    lines = line1.unionByName(line2).unionByName(line3).unionByName(line4).unionByName(line5)
    w = Window.partitionBy("day").orderBy("group", "sub")
    return lines.select("day", F.row_number().over(w).cast("int").alias("position"), "text")
