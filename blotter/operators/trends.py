"""Trend views over the daily trend series: periods, buckets, rates and grids.

The input is ``daily_trends`` (date x jurisdiction x category counts), which
is small compared with the fact table. A period is resolved into a one-row
DataFrame of bounds (``period_from``, ``period_to``, ``granularity``) from the
series' own first and last dates, so nothing is collected to the driver; the
slice is a join of the series against that single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import rules as R

PRESETS = ("90d", "1y", "ytd", "all")
FEED_COLUMNS = ("moco", "dc", "pgc", "fairfax", "pwc")
PER_RESIDENTS = 100000.0
DAY_GRAIN_MAX_DAYS = 120
WEEK_GRAIN_MAX_DAYS = 550

DAYPARTS = ("Morning", "Afternoon", "Evening", "Night")


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def period_bounds(trends: DataFrame, preset: str | None = "90d", from_month: str | None = None,
                  to_month: str | None = None) -> DataFrame:
    """One row: min_date, max_date, period_from, period_to, granularity."""
    ext = trends.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    mx, mn = F.col("max_date"), F.col("min_date")
    if preset is None:
        a, b = sorted([from_month, to_month])
        start = F.to_date(F.lit(a + "-01"))
        end = F.last_day(F.to_date(F.lit(b + "-01")))
        pf, pt = F.greatest(start, mn), F.least(end, mx)
        span = F.datediff(pt, pf)
        grain = (F.when(span <= DAY_GRAIN_MAX_DAYS, "day").when(span <= WEEK_GRAIN_MAX_DAYS, "week")
                  .otherwise("month"))
        return ext.select("min_date", "max_date", pf.alias("period_from"), pt.alias("period_to"),
                          grain.alias("granularity"))
    if preset == "90d":
        start, grain = F.date_sub(mx, 90), "day"
    elif preset == "1y":
        # same month and day a year earlier; a missing day rolls over (29 February -> 1 March)
        start = F.date_add(F.make_date(F.year(mx) - 1, F.month(mx), F.lit(1)), F.dayofmonth(mx) - 1)
        grain = "week"
    elif preset == "ytd":
        start, grain = F.make_date(F.year(mx), F.lit(1), F.lit(1)), "week"
    elif preset == "all":
        start, grain = mn, "month"
    else:
        raise ValueError(f"unknown preset {preset!r}")
    return ext.select("min_date", "max_date", F.greatest(start, mn).alias("period_from"),
                      mx.alias("period_to"), F.lit(grain).alias("granularity"))


def _filters(jurisdiction: str | None, category: str | None) -> Column:
    cond = F.lit(True)
    if jurisdiction:
        cond = cond & (F.col("jurisdiction") == jurisdiction)
    if category:
        cond = cond & (F.col("offense_category") == category)
    return cond


def period_slice(trends: DataFrame, preset: str | None = "90d", from_month: str | None = None,
                 to_month: str | None = None, jurisdiction: str | None = None,
                 category: str | None = None) -> DataFrame:
    """Trend rows within the resolved period and filters, with the period's bounds."""
    b = period_bounds(trends, preset, from_month, to_month).select("period_from", "period_to", "granularity")
    return (trends.where(_filters(jurisdiction, category))
                  .join(b, (F.col("date") >= F.col("period_from")) & (F.col("date") <= F.col("period_to")))
                  .select("date", "jurisdiction", "offense_category", "count",
                          "period_from", "period_to", "granularity"))


def bucket_of(date: Column, grain: Column) -> Column:
    """'YYYY-MM-DD' (day), the Monday on or before it (week), or 'YYYY-MM' (month)."""
    return (F.when(grain == "day", F.date_format(date, "yyyy-MM-dd"))
             .when(grain == "week", F.date_format(F.date_trunc("week", date).cast("date"), "yyyy-MM-dd"))
             .otherwise(F.date_format(date, "yyyy-MM")))


def bucketed_series(slice_: DataFrame) -> DataFrame:
    """The slice summed per (bucket, jurisdiction)."""
    return (slice_.groupBy(bucket_of(F.col("date"), F.col("granularity")).alias("bucket"), "jurisdiction")
                  .agg(F.sum("count").cast("long").alias("count")))


def scope(trends: DataFrame, jurisdiction: str | None) -> DataFrame:
    """One row ``jurisdictions``: the parameter, else every jurisdiction in the series."""
    if jurisdiction:
        return trends.sparkSession.range(1).select(F.array(F.lit(jurisdiction)).alias("jurisdictions"))
    return trends.agg(F.sort_array(F.collect_set("jurisdiction")).alias("jurisdictions"))


def _bucket_dates() -> Column:
    """The sequence of bucket start dates of the period held in the current row."""
    g, pf, pt = F.col("granularity"), F.col("period_from"), F.col("period_to")
    week0 = F.date_trunc("week", pf).cast("date")
    month0 = F.date_trunc("month", pf).cast("date")
    return (F.when(g == "day", F.sequence(pf, pt, F.expr("INTERVAL 1 DAY")))
             .when(g == "week", F.when(week0 <= pt, F.sequence(week0, pt, F.expr("INTERVAL 7 DAYS"))))
             .otherwise(F.sequence(month0, F.date_trunc("month", pt).cast("date"), F.expr("INTERVAL 1 MONTH"))))


def dense_series(trends: DataFrame, preset: str | None = "90d", from_month: str | None = None,
                 to_month: str | None = None, jurisdiction: str | None = None,
                 category: str | None = None) -> DataFrame:
    """Every (bucket, jurisdiction in scope) of the period, zero-filled.

    The grid comes from the single bounds row: its bucket sequence and its
    scope list are exploded in turn, so no join is needed to pair them.
    """
    bounds = _one(period_bounds(trends, preset, from_month, to_month)).join(
        _one(scope(trends, jurisdiction)), "_one")
    grid = (bounds.where(F.col("period_from") <= F.col("period_to"))
                  .select(F.explode(_bucket_dates()).alias("d"), "granularity", "jurisdictions")
                  .select(bucket_of(F.col("d"), F.col("granularity")).alias("bucket"),
                          F.explode("jurisdictions").alias("jurisdiction")))
    sums = bucketed_series(period_slice(trends, preset, from_month, to_month, jurisdiction, category))
    return (grid.join(sums, ["bucket", "jurisdiction"], "left")
                .select("bucket", "jurisdiction", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def _rate(count: Column, population: Column) -> Column:
    return F.when(F.coalesce(population, F.lit(0)) == 0, F.lit(0.0)) \
            .otherwise(count.cast("double") / population * PER_RESIDENTS)


def _populations(jurisdictions: DataFrame) -> DataFrame:
    return jurisdictions.select(F.col("jurisdiction"), F.col("population").cast("double").alias("population"))


def _scope_population(trends: DataFrame, jurisdictions: DataFrame, jurisdiction: str | None) -> DataFrame:
    """One row ``scope_population``: summed population of the jurisdictions in scope."""
    jurs = scope(trends, jurisdiction).select(F.explode("jurisdictions").alias("jurisdiction"))
    return (jurs.join(_populations(jurisdictions), "jurisdiction", "left")
                .agg(F.sum("population").alias("scope_population")))


def rates_per_100k(trends: DataFrame, jurisdictions: DataFrame, preset: str | None = "90d",
                   from_month: str | None = None, to_month: str | None = None,
                   jurisdiction: str | None = None, category: str | None = None) -> DataFrame:
    """Per-bucket rates per 100,000 residents, per jurisdiction and combined (jurisdiction NULL)."""
    dense = dense_series(trends, preset, from_month, to_month, jurisdiction, category)
    per = (dense.join(_populations(jurisdictions), "jurisdiction", "left")
                .select("bucket", "jurisdiction", "count", _rate(F.col("count"), F.col("population")).alias("rate")))
    combined = (_one(dense.groupBy("bucket").agg(F.sum("count").cast("long").alias("count")))
                .join(_one(_scope_population(trends, jurisdictions, jurisdiction)), "_one")
                .select("bucket", F.lit(None).cast("string").alias("jurisdiction"), "count",
                        _rate(F.col("count"), F.col("scope_population")).alias("rate")))
    return per.unionByName(combined)


def period_summary(trends: DataFrame, jurisdictions: DataFrame, preset: str | None = "90d",
                   from_month: str | None = None, to_month: str | None = None,
                   jurisdiction: str | None = None, category: str | None = None) -> DataFrame:
    """Period cards: per-jurisdiction counts, shares and rates, and the total with daily averages."""
    sl = period_slice(trends, preset, from_month, to_month, jurisdiction, category)
    bounds = period_bounds(trends, preset, from_month, to_month)
    jurs = scope(trends, jurisdiction).select(F.explode("jurisdictions").alias("jurisdiction"))
    counts = sl.groupBy("jurisdiction").agg(F.sum("count").cast("long").alias("count"))
    per = (jurs.join(counts, "jurisdiction", "left").join(_populations(jurisdictions), "jurisdiction", "left")
               .select("jurisdiction", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "population"))
    total = _one(per.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total")))
    days = F.greatest(F.datediff("period_to", "period_from") + 1, F.lit(1))
    info = (total.join(_one(_scope_population(trends, jurisdictions, jurisdiction)), "_one")
                 .join(_one(bounds.select(days.alias("days"))), "_one"))
    rows = (_one(per).join(info, "_one")
            .select("jurisdiction", "count",
                    F.when(F.col("total") != 0, F.col("count") / F.col("total") * 100).alias("share_pct"),
                    _rate(F.col("count"), F.col("population")).alias("rate"),
                    F.lit(None).cast("double").alias("daily_avg"), F.lit(None).cast("double").alias("daily_avg_rate")))
    avg = F.col("total") / F.col("days")
    tot = info.select(F.lit(None).cast("string").alias("jurisdiction"), F.col("total").alias("count"),
                      F.lit(None).cast("double").alias("share_pct"),
                      _rate(F.col("total"), F.col("scope_population")).alias("rate"),
                      avg.alias("daily_avg"), _rate(avg, F.col("scope_population")).alias("daily_avg_rate"))
    return rows.unionByName(tot)


def volume_table(trends: DataFrame, jurisdictions: DataFrame, measure: str = "count", preset: str | None = "90d",
                 from_month: str | None = None, to_month: str | None = None,
                 jurisdiction: str | None = None, category: str | None = None) -> DataFrame:
    """Bucket x jurisdiction table with a total column, as counts or rates per 100,000."""
    dense = dense_series(trends, preset, from_month, to_month, jurisdiction, category)
    pops = _populations(jurisdictions)
    d = dense.join(pops, "jurisdiction", "left")
    value = F.col("count").cast("double") if measure == "count" else _rate(F.col("count"), F.col("population"))
    wide = d.groupBy("bucket").pivot("jurisdiction", list(FEED_COLUMNS)).agg(F.first(value))
    totals = _one(dense.groupBy("bucket").agg(F.sum("count").cast("long").alias("_total")))
    pop = _one(_scope_population(trends, jurisdictions, jurisdiction))
    total = (F.col("_total").cast("double") if measure == "count"
             else _rate(F.col("_total"), F.col("scope_population")))
    return (wide.join(totals.join(pop, "_one").drop("_one"), "bucket")
                .select("bucket", *[F.col(c).cast("double").alias(c) for c in FEED_COLUMNS], total.alias("total")))


def category_matrix(slice_: DataFrame) -> DataFrame:
    """Category x jurisdiction counts for the period; non-empty categories ranked by total."""
    wide = (slice_.groupBy("offense_category").pivot("jurisdiction", list(FEED_COLUMNS))
                  .agg(F.sum("count").cast("long")))
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in FEED_COLUMNS]
    wide = wide.select("offense_category", *cols)
    total = sum((F.col(c) for c in FEED_COLUMNS), F.lit(0)).cast("long")
    w = Window.orderBy(F.col("total").desc(), R.category_order(F.col("offense_category")), "offense_category")
    return (wide.withColumn("total", total).where(F.col("total") != 0)
                .withColumn("rank", F.row_number().over(w).cast("int")))


def prior_period_delta(trends: DataFrame, preset: str | None = "90d", from_month: str | None = None,
                       to_month: str | None = None, jurisdiction: str | None = None,
                       category: str | None = None) -> DataFrame:
    """Per category in the period: current and prior-period counts and the percent change."""
    bounds = period_bounds(trends, preset, from_month, to_month)
    n = F.datediff("period_to", "period_from") + 1
    b = bounds.select("min_date", "period_from", "period_to",
                      F.date_sub("period_from", n).alias("prior_from"),
                      F.date_sub("period_from", 1).alias("prior_to"))
    d = F.col("date")
    rows = (trends.where(_filters(jurisdiction, category))
                  .join(b, (d >= F.col("prior_from")) & (d <= F.col("period_to"))))
    cur = F.sum(F.when(d >= F.col("period_from"), F.col("count")).otherwise(0))
    pri = F.sum(F.when(d <= F.col("prior_to"), F.col("count")).otherwise(0))
    per = (rows.groupBy("offense_category", "prior_from", "min_date")
               .agg(cur.cast("long").alias("current"), pri.cast("long").alias("prior_raw")))
    early = F.col("prior_from") < F.col("min_date")
    prior = F.when(early, F.lit(0)).otherwise(F.col("prior_raw")).cast("long")
    return (per.where(F.col("current") != 0)
               .select("offense_category", "current", prior.alias("prior"),
                       F.when(~early & (F.col("prior_raw") != 0),
                              (F.col("current") - F.col("prior_raw")) / F.col("prior_raw") * 100)
                        .alias("pct_change")))


def peak_bucket(dense: DataFrame) -> DataFrame:
    """The bucket with the largest total over the scope, earliest on ties; none if all zero."""
    totals = dense.groupBy("bucket").agg(F.sum("count").cast("long").alias("total"))
    return (totals.where(F.col("total") > 0)
                  .agg(F.min_by(F.struct("bucket", "total"), F.struct((-F.col("total")).alias("n"), "bucket"))
                       .alias("p"))
                  .where(F.col("p").isNotNull())
                  .select("p.bucket", "p.total"))


def daypart_of(hour: Column) -> Column:
    """Morning 6-11, Afternoon 12-16, Evening 17-21, Night 22-5 (same weekday)."""
    return (F.when((hour >= 6) & (hour <= 11), "Morning").when((hour >= 12) & (hour <= 16), "Afternoon")
             .when((hour >= 17) & (hour <= 21), "Evening").otherwise("Night"))


def daypart_grid(heatmap: DataFrame, jurisdiction: str | None = None, category: str | None = None) -> DataFrame:
    """The dense 7 x 4 weekday-by-daypart grid with intensity relative to the largest cell."""
    spark = heatmap.sparkSession
    cells = spark.createDataFrame([(w, p) for w in range(7) for p in DAYPARTS], "weekday int, daypart string")
    sums = (heatmap.where(_filters(jurisdiction, category))
                   .groupBy("weekday", daypart_of(F.col("hour")).alias("daypart"))
                   .agg(F.sum("count").cast("long").alias("count")))
    grid = cells.join(sums, ["weekday", "daypart"], "left").select(
        "weekday", "daypart", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    top = F.max("count").over(Window.partitionBy(F.lit(1)))
    return grid.withColumn("intensity", F.col("count") / F.greatest(top, F.lit(1)))


def peak_quiet_daypart(grid: DataFrame) -> DataFrame:
    """The first busiest and first quietest cell, scanning Monday to Sunday, Morning to Night."""
    order = F.struct(F.pmod(F.col("weekday") + 6, F.lit(7)).alias("d"),
                     F.array_position(F.array(*[F.lit(p) for p in DAYPARTS]), F.col("daypart")).alias("p"))
    cell = F.struct("weekday", "daypart", "count")
    agg = grid.agg(F.max("count").alias("mx"),
                   F.min_by(cell, F.struct((-F.col("count")).alias("c"), order.alias("o"))).alias("peak"),
                   F.min_by(cell, F.struct(F.col("count").alias("c"), order.alias("o"))).alias("quiet"))
    peak = agg.where(F.col("mx") > 0).select(F.lit("peak").alias("kind"), "peak.*")
    quiet = agg.where(F.col("mx") > 0).select(F.lit("quiet").alias("kind"), "quiet.*")
    return peak.unionByName(quiet)
