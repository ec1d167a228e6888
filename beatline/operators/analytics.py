"""Dashboard analytics over fact rows.

Inputs are fact rows (``fact_rows``: the ten published columns plus
``report_month``), already limited to the reporting period where the
question asks for it. Every count is of rows, repeats included. Each
aggregate is a partial (map-side) aggregate followed by one shuffle on the
group keys; windows only run over the small aggregated tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.classify import PROPERTY, VIOLENT
from beatline.functions.months import add_months, reporting_period
from beatline.operators.sql_common import ALL_FACT_ROWS_SQL, FACT_ROWS_SQL, LABEL_CASE_SQL, REGULAR_ROWS_SQL
from beatline.schema import LABEL

TREND_LABELS = [VIOLENT, PROPERTY]


def _count(name: str = "offense_count", rows: str | None = None):
    """Number of rows; where each stands for several, the column ``rows`` says for how many."""
    return (F.sum(rows) if rows else F.count(F.lit(1))).alias(name)


def monthly_row_count(staged: DataFrame, rows: str | None = None) -> DataFrame:
    """Rows per report month; NULL report times form one NULL month."""
    return staged.groupBy("report_month").agg(_count("row_count", rows))


MONTHLY_ROW_COUNT_SQL = (
    "SELECT CAST(date_trunc('month', report_datetime) AS DATE) AS report_month, count(*) AS row_count "
    f"FROM ({REGULAR_ROWS_SQL}) GROUP BY 1"
)


def category_trend(fact: DataFrame, rows: str | None = None) -> DataFrame:
    """Violent and property rows per month (no zero rows)."""
    return (
        fact.where(F.col(LABEL).isin(TREND_LABELS))
        .groupBy("report_month", LABEL)
        .agg(_count(rows=rows))
    )


CATEGORY_TREND_SQL = (
    "SELECT report_month, violent_or_property_category, count(*) AS offense_count "
    f"FROM ({FACT_ROWS_SQL}) WHERE violent_or_property_category IN ('violent', 'property') GROUP BY 1, 2"
)


def top_areas(fact: DataFrame, n: int = 10, rows: str | None = None) -> DataFrame:
    """Top ``n`` areas per label by rows; ties by area, NULL last; ranks unshared."""
    counts = fact.where(F.col(LABEL).isin(TREND_LABELS)).groupBy(LABEL, "area").agg(_count(rows=rows))
    w = Window.partitionBy(LABEL).orderBy(F.col("offense_count").desc(), F.col("area").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


TOP_AREAS_SQL = (
    "SELECT * FROM (SELECT violent_or_property_category, area, offense_count, "
    "CAST(row_number() OVER (PARTITION BY violent_or_property_category "
    "ORDER BY offense_count DESC, area ASC NULLS LAST) AS INTEGER) AS rank FROM ("
    "SELECT violent_or_property_category, area, count(*) AS offense_count "
    f"FROM ({FACT_ROWS_SQL}) WHERE violent_or_property_category IN ('violent', 'property') GROUP BY 1, 2)) "
    "WHERE rank <= 10"
)


def offense_breakdown(fact: DataFrame, rows: str | None = None) -> DataFrame:
    """Rows per (label, parent group, offense) and their share of the label."""
    counts = fact.groupBy(LABEL, "offense_parent_group", "offense").agg(_count(rows=rows))
    total = F.sum("offense_count").over(Window.partitionBy(LABEL))
    return counts.withColumn("share", F.col("offense_count") / total)


OFFENSE_BREAKDOWN_SQL = (
    "SELECT violent_or_property_category, offense_parent_group, offense, offense_count, "
    "offense_count / sum(offense_count) OVER (PARTITION BY violent_or_property_category) AS share FROM ("
    "SELECT violent_or_property_category, offense_parent_group, offense, count(*) AS offense_count "
    f"FROM ({FACT_ROWS_SQL}) GROUP BY 1, 2, 3)"
)


def category_share_by_area(fact: DataFrame) -> DataFrame:
    """Per area: rows by label and the violent and property shares."""
    lab = F.col(LABEL)
    out = fact.groupBy("area").agg(
        _count("total_count"),
        F.count(F.when(lab == VIOLENT, 1)).alias("violent_count"),
        F.count(F.when(lab == PROPERTY, 1)).alias("property_count"),
        F.count(F.when(~lab.isin(TREND_LABELS), 1)).alias("other_count"),
    )
    return out.withColumn("violent_share", F.col("violent_count") / F.col("total_count")).withColumn(
        "property_share", F.col("property_count") / F.col("total_count")
    )


CATEGORY_SHARE_BY_AREA_SQL = (
    "SELECT area, total_count, violent_count, property_count, other_count, "
    "violent_count / total_count AS violent_share, property_count / total_count AS property_share FROM ("
    "SELECT area, count(*) AS total_count, "
    "count(*) FILTER (WHERE violent_or_property_category = 'violent') AS violent_count, "
    "count(*) FILTER (WHERE violent_or_property_category = 'property') AS property_count, "
    "count(*) FILTER (WHERE violent_or_property_category = 'other') AS other_count "
    f"FROM ({FACT_ROWS_SQL}) GROUP BY 1)"
)


def area_month_trend(fact: DataFrame) -> DataFrame:
    """Rows per (month, area, label); combinations without rows are absent."""
    return fact.groupBy("report_month", "area", LABEL).agg(_count())


AREA_MONTH_TREND_SQL = (
    "SELECT report_month, area, violent_or_property_category, count(*) AS offense_count "
    f"FROM ({FACT_ROWS_SQL}) GROUP BY 1, 2, 3"
)


def precinct_rollup(rows: DataFrame) -> DataFrame:
    """Counts by precinct, sector and beat with subtotals and a grand total.

    ``level`` is the number of grouped columns (3 = beat, 0 = grand total);
    NULL data values stay distinct from subtotal rows through ``level``.
    """
    out = rows.rollup("precinct", "sector", "beat").agg(_count(), F.grouping_id().alias("_gid"))
    level = (3 - F.bit_count(F.col("_gid"))).cast("int")
    return out.select(level.alias("level"), "precinct", "sector", "beat", "offense_count")


PRECINCT_ROLLUP_SQL = (
    "SELECT CAST(3 - bit_count(CAST(grouping(precinct, sector, beat) AS INTEGER)) AS INTEGER) AS level, "
    "precinct, sector, beat, count(*) AS offense_count "
    f"FROM ({FACT_ROWS_SQL}) GROUP BY ROLLUP (precinct, sector, beat)"
)


def _label_month_counts(fact: DataFrame) -> DataFrame:
    return fact.where(F.col(LABEL).isin(TREND_LABELS)).groupBy("report_month", LABEL).agg(_count())


def year_over_year_change(all_fact: DataFrame, as_of) -> DataFrame:
    """Each period month's violent and property rows against the same month a
    year earlier (counted from all rows, so the prior year needs no period)."""
    start, end = reporting_period(as_of)
    counts = _label_month_counts(
        all_fact.where((F.col("report_month") >= F.lit(add_months(start, -12))) & (F.col("report_month") < F.lit(end)))
    )
    cur = counts.where(F.col("report_month") >= F.lit(start))
    prior = counts.select(
        F.add_months("report_month", 12).alias("report_month"), LABEL, F.col("offense_count").alias("prior_year_count")
    )
    out = cur.join(prior, ["report_month", LABEL], "left").fillna(0, ["prior_year_count"])
    change = F.col("offense_count") - F.col("prior_year_count")
    return out.select(
        "report_month",
        LABEL,
        "offense_count",
        "prior_year_count",
        change.alias("change"),
        F.when(F.col("prior_year_count") != 0, change / F.col("prior_year_count")).alias("pct_change"),
    )


YEAR_OVER_YEAR_CHANGE_SQL = (
    "WITH c AS (SELECT report_month, violent_or_property_category, count(*) AS n "
    f"FROM ({ALL_FACT_ROWS_SQL}) WHERE violent_or_property_category IN ('violent', 'property') GROUP BY 1, 2) "
    "SELECT cur.report_month, cur.violent_or_property_category, cur.n AS offense_count, "
    "coalesce(p.n, 0) AS prior_year_count, cur.n - coalesce(p.n, 0) AS change, "
    "CASE WHEN coalesce(p.n, 0) = 0 THEN NULL ELSE (cur.n - p.n) / p.n END AS pct_change "
    "FROM c cur LEFT JOIN c p ON p.violent_or_property_category = cur.violent_or_property_category "
    "AND p.report_month = CAST(cur.report_month - INTERVAL 12 MONTH AS DATE) "
    "WHERE cur.report_month >= DATE '2025-01-01' AND cur.report_month < DATE '2026-10-01'"
)


def _label_frame(spark, labels=TREND_LABELS) -> DataFrame:
    return spark.createDataFrame([(x,) for x in labels], f"{LABEL} string")


def rolling_trend(all_fact: DataFrame, as_of) -> DataFrame:
    """Violent and property rows per month with a trailing three-month sum.

    The calendar runs from the first month with any fact row through the last
    closed month and is built in Spark from the data's first month, so empty
    months appear with 0.
    """
    _, end = reporting_period(as_of)
    last = add_months(end, -1)
    scoped = all_fact.where(F.col("report_month") < F.lit(end))
    first = scoped.agg(F.min("report_month").alias("first"))
    calendar = first.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence(F.col("first"), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    )
    grid = calendar.select("report_month", F.explode(F.array(*[F.lit(x) for x in TREND_LABELS])).alias(LABEL))
    counts = _label_month_counts(scoped)
    out = grid.join(counts, ["report_month", LABEL], "left").fillna(0, ["offense_count"])
    w = Window.partitionBy(LABEL).orderBy("report_month").rowsBetween(-2, 0)
    return out.withColumn("trailing_3_month_count", F.sum("offense_count").over(w))


ROLLING_TREND_SQL = (
    f"WITH f AS (SELECT * FROM ({ALL_FACT_ROWS_SQL}) WHERE report_month < DATE '2026-10-01'), "
    "cal AS (SELECT CAST(m AS DATE) AS report_month FROM (SELECT unnest(generate_series("
    "(SELECT min(report_month) FROM f)::TIMESTAMP, TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS m)), "
    "lab AS (SELECT * FROM (VALUES ('violent'), ('property')) t(violent_or_property_category)), "
    "c AS (SELECT report_month, violent_or_property_category, count(*) AS n FROM f GROUP BY 1, 2), "
    "g AS (SELECT cal.report_month, lab.violent_or_property_category, coalesce(c.n, 0) AS offense_count "
    "FROM cal CROSS JOIN lab LEFT JOIN c USING (report_month, violent_or_property_category)) "
    "SELECT report_month, violent_or_property_category, offense_count, "
    "CAST(sum(offense_count) OVER (PARTITION BY violent_or_property_category ORDER BY report_month "
    "ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_3_month_count FROM g"
)


def area_rank_movement(fact: DataFrame) -> DataFrame:
    """Each area's monthly rank by violent plus property rows and its change
    from the month before (NULL when the area had no rows then)."""
    counts = fact.where(F.col(LABEL).isin(TREND_LABELS)).groupBy("report_month", "area").agg(_count())
    w = Window.partitionBy("report_month").orderBy(F.col("offense_count").desc(), F.col("area").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    prev = ranked.select(
        F.add_months("report_month", 1).alias("_m"), F.col("area").alias("_a"), F.col("rank").alias("previous_rank")
    )
    cond = (ranked["report_month"] == prev["_m"]) & ranked["area"].eqNullSafe(prev["_a"])
    out = ranked.join(prev, cond, "left")
    return out.select(
        "report_month", "area", "offense_count", "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("movement"),
    )


AREA_RANK_MOVEMENT_SQL = (
    "WITH r AS (SELECT report_month, area, offense_count, CAST(row_number() OVER (PARTITION BY report_month "
    "ORDER BY offense_count DESC, area ASC NULLS LAST) AS INTEGER) AS rank FROM ("
    "SELECT report_month, area, count(*) AS offense_count "
    f"FROM ({FACT_ROWS_SQL}) WHERE violent_or_property_category IN ('violent', 'property') GROUP BY 1, 2)) "
    "SELECT r.report_month, r.area, r.offense_count, r.rank, p.rank AS previous_rank, "
    "CAST(p.rank - r.rank AS INTEGER) AS movement FROM r LEFT JOIN r p "
    "ON p.report_month = CAST(r.report_month - INTERVAL 1 MONTH AS DATE) AND p.area IS NOT DISTINCT FROM r.area"
)


def hour_weekday_profile(fact: DataFrame) -> DataFrame:
    """Rows by label, weekday (1 = Monday) and hour of the zone-less report time."""
    return fact.groupBy(
        LABEL,
        (F.weekday("report_datetime") + 1).cast("int").alias("weekday"),
        F.hour("report_datetime").cast("int").alias("hour"),
    ).agg(_count())


HOUR_WEEKDAY_PROFILE_SQL = (
    "SELECT violent_or_property_category, CAST(isodow(report_datetime) AS INTEGER) AS weekday, "
    "CAST(hour(report_datetime) AS INTEGER) AS hour, count(*) AS offense_count "
    f"FROM ({FACT_ROWS_SQL}) GROUP BY 1, 2, 3"
)


def offenses_per_report(fact: DataFrame) -> DataFrame:
    """How many reports hold k distinct offense ids."""
    per_report = (
        fact.where(F.col("report_number").isNotNull())
        .groupBy("report_number")
        .agg(F.count_distinct("offense_id").cast("int").alias("offenses_in_report"))
    )
    return per_report.groupBy("offenses_in_report").agg(_count("report_count"))


OFFENSES_PER_REPORT_SQL = (
    "SELECT CAST(k AS INTEGER) AS offenses_in_report, count(*) AS report_count FROM ("
    f"SELECT report_number, count(DISTINCT offense_id) AS k FROM ({FACT_ROWS_SQL}) "
    "WHERE report_number IS NOT NULL GROUP BY 1) GROUP BY 1"
)


def grid_hotspots(fact: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` map cells (0.01 degree) per label by rows."""
    usable = fact.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0))
        & F.col(LABEL).isin(TREND_LABELS)
    )
    cells = usable.groupBy(
        LABEL,
        F.floor(F.col("latitude") * 100).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * 100).cast("int").alias("cell_lon"),
    ).agg(_count())
    w = Window.partitionBy(LABEL).orderBy(F.col("offense_count").desc(), "cell_lat", "cell_lon")
    return cells.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


GRID_HOTSPOTS_SQL = (
    "SELECT * FROM (SELECT violent_or_property_category, cell_lat, cell_lon, offense_count, "
    "CAST(row_number() OVER (PARTITION BY violent_or_property_category ORDER BY offense_count DESC, "
    "cell_lat, cell_lon) AS INTEGER) AS rank FROM (SELECT violent_or_property_category, "
    "CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lon, "
    f"count(*) AS offense_count FROM ({FACT_ROWS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL "
    "AND NOT (latitude = 0.0 AND longitude = 0.0) AND violent_or_property_category IN ('violent', 'property') "
    "GROUP BY 1, 2, 3)) WHERE rank <= 20"
)


def area_anomaly_months(all_fact: DataFrame, as_of, min_count: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Months whose area count jumps above mean + ``sigmas`` * sd of its
    previous 12 calendar months (missing months count 0).

    The baseline is a range window over the sparse (area, month) counts:
    sums of counts and squared counts over the 12 months before, divided by
    12, so empty months need no rows.
    """
    start, end = reporting_period(as_of)
    scoped = all_fact.where((F.col("report_month") >= F.lit(add_months(start, -12))) & (F.col("report_month") < F.lit(end)))
    counts = scoped.groupBy("area", "report_month").agg(_count())
    idx = (F.year("report_month") * 12 + F.month("report_month")).cast("long")
    counts = counts.withColumn("_k", idx)
    w = Window.partitionBy("area").orderBy("_k").rangeBetween(-12, -1)
    s = F.coalesce(F.sum("offense_count").over(w), F.lit(0))
    ss = F.coalesce(F.sum(F.col("offense_count") * F.col("offense_count")).over(w), F.lit(0))
    out = counts.withColumn("_s", s).withColumn("_ss", ss)
    mean = F.col("_s") / F.lit(12.0)
    var = F.col("_ss") / F.lit(12.0) - mean * mean
    out = out.withColumn("baseline_mean", mean).withColumn("baseline_sd", F.sqrt(F.greatest(var, F.lit(0.0))))
    return out.where(
        (F.col("report_month") >= F.lit(start))
        & (F.col("offense_count") >= min_count)
        & (F.col("offense_count") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
    ).select("report_month", "area", "offense_count", "baseline_mean", "baseline_sd")


AREA_ANOMALY_MONTHS_SQL = (
    "WITH c AS (SELECT area, report_month, count(*) AS offense_count, "
    "year(report_month) * 12 + month(report_month) AS k "
    f"FROM ({ALL_FACT_ROWS_SQL}) WHERE report_month >= DATE '2024-01-01' AND report_month < DATE '2026-10-01' "
    "GROUP BY 1, 2), b AS (SELECT area, report_month, offense_count, "
    "coalesce(sum(offense_count) OVER w, 0) AS s, coalesce(sum(offense_count * offense_count) OVER w, 0) AS ss "
    "FROM c WINDOW w AS (PARTITION BY area ORDER BY k RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)), "
    "m AS (SELECT *, s / 12.0 AS baseline_mean, sqrt(greatest(ss / 12.0 - (s / 12.0) * (s / 12.0), 0.0)) "
    "AS baseline_sd FROM b) SELECT report_month, area, offense_count, baseline_mean, baseline_sd FROM m "
    "WHERE report_month >= DATE '2025-01-01' AND offense_count >= 10 "
    "AND offense_count > baseline_mean + 3 * baseline_sd"
)


def approx_distinct_reports(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reports per (month, area); the
    sketches merge map-side, so a hot area costs no more than a cold one."""
    return fact.groupBy("report_month", "area").agg(
        F.approx_count_distinct("report_number", rsd).cast("bigint").alias("approx_reports")
    )


def category_trend_slope(fact: DataFrame, as_of) -> DataFrame:
    """Least-squares line through the monthly violent and property counts of
    the period (t = 0 for its first month; empty months count 0).

    With every month of the period present, the sums over t are closed forms
    and empty months add nothing to the sums over y, so one aggregate of
    (count, t * count) per label gives the fit without a month grid.
    """
    start, end = reporting_period(as_of)
    months = (end.year - start.year) * 12 + end.month - start.month
    t = ((F.year("report_month") - start.year) * 12 + F.month("report_month") - start.month).cast("double")
    sums = fact.where(F.col(LABEL).isin(TREND_LABELS)).groupBy(LABEL).agg(
        F.count(F.lit(1)).cast("double").alias("_sy"), F.sum(t).alias("_sty")
    )
    out = _label_frame(fact.sparkSession).join(sums, LABEL, "left").fillna(0.0, ["_sy", "_sty"])
    n = float(months)
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    den = n * stt - st * st
    slope = (F.lit(n) * F.col("_sty") - F.lit(st) * F.col("_sy")) / F.lit(den) if den else F.lit(0.0)
    out = out.withColumn("slope", slope)
    intercept = (F.col("_sy") - F.col("slope") * F.lit(st)) / F.lit(n) if n else F.lit(None).cast("double")
    return out.select(LABEL, F.lit(months).cast("int").alias("months"), "slope", intercept.alias("intercept"))


CATEGORY_TREND_SLOPE_SQL = (
    "WITH cal AS (SELECT CAST(m AS DATE) AS report_month FROM (SELECT unnest(generate_series("
    "TIMESTAMP '2025-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS m)), "
    "lab AS (SELECT * FROM (VALUES ('violent'), ('property')) t(violent_or_property_category)), "
    f"c AS (SELECT report_month, violent_or_property_category, count(*) AS n FROM ({FACT_ROWS_SQL}) GROUP BY 1, 2), "
    "g AS (SELECT lab.violent_or_property_category, "
    "(year(cal.report_month) - 2025) * 12 + month(cal.report_month) - 1 AS t, "
    "CAST(coalesce(c.n, 0) AS DOUBLE) AS y FROM cal CROSS JOIN lab LEFT JOIN c USING (report_month, violent_or_property_category)) "
    "SELECT violent_or_property_category, CAST(count(*) AS INTEGER) AS months, regr_slope(y, t) AS slope, "
    "regr_intercept(y, t) AS intercept FROM g GROUP BY 1"
)


def monthly_count_forecast(all_fact: DataFrame, as_of, horizon: int = 3, window_months: int = 12) -> DataFrame:
    """Next months' violent and property rows per area.

    The forecast is the mean monthly count over the last ``window_months``
    closed months (empty months count 0, so areas with older rows alone get 0), held for ``horizon`` months past
    the last closed month. Scored on held-out months at 28 cut-off dates it
    had a lower error than recent-month means, blends of them, a fitted
    trend line (which overreacts to the noise of small area counts) and
    repeating the last month. The least-squares slope over the window is
    reported as ``trend_per_month``. Everything comes from per-group sums, so
    it is one aggregate however many areas there are.
    """
    _, end = reporting_period(as_of)
    first = add_months(end, -window_months)
    n = float(window_months)
    t = ((F.year("report_month") - first.year) * 12 + F.month("report_month") - first.month).cast("double")
    scoped = all_fact.where(F.col(LABEL).isin(TREND_LABELS) & (F.col("report_month") < F.lit(end)))
    monthly = scoped.groupBy("area", LABEL, "report_month").agg(_count("_y"))
    recent = F.col("report_month") >= F.lit(first)
    y = F.when(recent, F.col("_y")).otherwise(0)
    sums = monthly.groupBy("area", LABEL).agg(
        F.sum(y).cast("double").alias("_sy"),
        F.sum(y * t).alias("_sty"),
        F.count_if(recent).cast("int").alias("history_months"),
    )
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    den = n * stt - st * st
    slope = (F.lit(n) * F.col("_sty") - F.lit(st) * F.col("_sy")) / F.lit(den) if den else F.lit(0.0)
    level = F.col("_sy") / F.lit(n)
    fitted = sums.withColumn("trend_per_month", slope).withColumn("forecast_count", level)
    steps = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        "area",
        LABEL,
        F.add_months(F.lit(add_months(end, -1)), F.col("horizon")).alias("forecast_month"),
        F.col("horizon").cast("int").alias("horizon"),
        "forecast_count",
        "trend_per_month",
        "history_months",
    )


def reporting_delay(fact_with_start: DataFrame) -> DataFrame:
    """Rows with a usable delay: hours from offense start to report, start not after report."""
    delay = F.timestamp_diff("MICROSECOND", F.col("offense_start_datetime"), F.col("report_datetime")) / F.lit(3.6e9)
    return fact_with_start.where(
        F.col("offense_start_datetime").isNotNull()
        & F.col("report_datetime").isNotNull()
        & (F.col("offense_start_datetime") <= F.col("report_datetime"))
    ).withColumn("delay_hours", delay.cast("double"))


def _exact_delay_stats(delays: DataFrame, keys: list, partitions: int | None) -> DataFrame:
    """Count, rows over 30 days, maximum and exact nearest-rank median and
    90th percentile of ``delay_hours`` per ``keys``.

    Exact percentiles come from a distributed sort: every delay gets its
    1-based rank and its group's size (``positions``), and the rows at ranks
    ceil(0.5 n) and ceil(0.9 n) are kept. No group is ever collected into
    one task and no row is joined to anything but the small per-partition
    span table, however large a group is. Several keys are ranked as one
    struct key, which compares field by field with NULL as a value.
    """
    from beatline.operators.transforms import positions

    grp = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    stats = delays.groupBy(*keys).agg(
        _count("row_count"),
        F.count(F.when(F.col("delay_hours") > 720.0, 1)).alias("over_30_days"),
        F.max("delay_hours").alias("max_delay_hours"),
    ).withColumn("_grp", grp)
    ranked = positions(
        delays.select(grp.alias("_grp"), "delay_hours"), "_grp", ["delay_hours"],
        partitions=partitions, name="_pos", total="_n",
    )
    r50 = F.ceil(F.col("_n") * F.lit(0.5))
    r90 = F.ceil(F.col("_n") * F.lit(0.9))
    picked = ranked.where((F.col("_pos") == r50) | (F.col("_pos") == r90))
    pct = picked.groupBy(F.col("_grp").alias("_pg")).agg(
        F.max(F.when(F.col("_pos") == r50, F.col("delay_hours"))).alias("median_delay_hours"),
        F.max(F.when(F.col("_pos") == r90, F.col("delay_hours"))).alias("p90_delay_hours"),
    )
    return stats.join(pct, F.col("_grp").eqNullSafe(F.col("_pg")), "left").select(
        *keys, "row_count", "median_delay_hours", "p90_delay_hours", "over_30_days", "max_delay_hours"
    )


def reporting_delay_stats(delays: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of the delay per label,
    with the count, rows over 30 days and the maximum."""
    return _exact_delay_stats(delays, [LABEL], partitions)


def report_delay_by_area(delays: DataFrame, partitions: int | None = None) -> DataFrame:
    """The same delay figures per (area, label), to show where offenses
    surface late. Areas compare as exact text; NULL is one area."""
    return _exact_delay_stats(delays, ["area", LABEL], partitions)


REPORTING_DELAY_STATS_SQL = (
    "WITH d AS (SELECT violent_or_property_category, "
    "date_diff('microsecond', offense_start_datetime, report_datetime) / 3.6e9 AS h "
    f"FROM ({FACT_ROWS_SQL}) WHERE offense_start_datetime IS NOT NULL "
    "AND offense_start_datetime <= report_datetime), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY violent_or_property_category ORDER BY h) AS pos, "
    "count(*) OVER (PARTITION BY violent_or_property_category) AS n FROM d) "
    "SELECT violent_or_property_category, max(n) AS row_count, "
    "max(h) FILTER (WHERE pos = ceil(0.5 * n)) AS median_delay_hours, "
    "max(h) FILTER (WHERE pos = ceil(0.9 * n)) AS p90_delay_hours, "
    "count(*) FILTER (WHERE h > 720) AS over_30_days, max(h) AS max_delay_hours FROM r GROUP BY 1"
)


REPORT_DELAY_BY_AREA_SQL = (
    "WITH d AS (SELECT area, violent_or_property_category, "
    "date_diff('microsecond', offense_start_datetime, report_datetime) / 3.6e9 AS h "
    f"FROM ({FACT_ROWS_SQL}) WHERE offense_start_datetime IS NOT NULL "
    "AND offense_start_datetime <= report_datetime), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY area, violent_or_property_category ORDER BY h) AS pos, "
    "count(*) OVER (PARTITION BY area, violent_or_property_category) AS n FROM d) "
    "SELECT area, violent_or_property_category, max(n) AS row_count, "
    "max(h) FILTER (WHERE pos = ceil(0.5 * n)) AS median_delay_hours, "
    "max(h) FILTER (WHERE pos = ceil(0.9 * n)) AS p90_delay_hours, "
    "count(*) FILTER (WHERE h > 720) AS over_30_days, max(h) AS max_delay_hours FROM r GROUP BY 1, 2"
)


def approx_delay_quantiles(delays: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delays per label from
    mergeable quantile sketches (rank error about 1 / ``accuracy``)."""
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy(LABEL).agg(_count("row_count"), q.alias("_q")).select(
        LABEL,
        "row_count",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )




def area_label_drift(fact: DataFrame, min_rows: int = 20, min_shift: float = 0.10) -> DataFrame:
    """Areas whose violent or property share moves by at least ``min_shift``
    from one calendar quarter to the next, both quarters holding at least
    ``min_rows`` rows. Areas compare as exact text; NULL is one area."""
    lab = F.col(LABEL)
    quarters = fact.groupBy("area", F.trunc("report_month", "quarter").alias("quarter")).agg(
        _count("total_count"),
        F.count(F.when(lab == VIOLENT, 1)).alias("_v"),
        F.count(F.when(lab == PROPERTY, 1)).alias("_p"),
    )
    quarters = quarters.select(
        "area",
        "quarter",
        "total_count",
        (F.col("_v") / F.col("total_count")).alias("violent_share"),
        (F.col("_p") / F.col("total_count")).alias("property_share"),
    )
    prev = quarters.select(
        F.add_months("quarter", 3).alias("_q"),
        F.col("area").alias("_a"),
        F.col("total_count").alias("_n"),
        F.col("violent_share").alias("previous_violent_share"),
        F.col("property_share").alias("previous_property_share"),
    )
    cond = (quarters["quarter"] == prev["_q"]) & quarters["area"].eqNullSafe(prev["_a"])
    out = quarters.join(prev, cond, "inner").withColumn(
        "violent_shift", F.col("violent_share") - F.col("previous_violent_share")
    ).withColumn("property_shift", F.col("property_share") - F.col("previous_property_share"))
    return out.where(
        (F.col("total_count") >= min_rows)
        & (F.col("_n") >= min_rows)
        & ((F.abs("violent_shift") >= min_shift) | (F.abs("property_shift") >= min_shift))
    ).select(
        "area", "quarter", "total_count", "violent_share", "property_share",
        "previous_violent_share", "previous_property_share", "violent_shift", "property_shift",
    )


AREA_LABEL_DRIFT_SQL = (
    "WITH q AS (SELECT area, CAST(date_trunc('quarter', report_month) AS DATE) AS quarter, count(*) AS total_count, "
    "count(*) FILTER (WHERE violent_or_property_category = 'violent') / count(*) AS violent_share, "
    "count(*) FILTER (WHERE violent_or_property_category = 'property') / count(*) AS property_share "
    f"FROM ({FACT_ROWS_SQL}) GROUP BY 1, 2) "
    "SELECT c.area, c.quarter, c.total_count, c.violent_share, c.property_share, "
    "p.violent_share AS previous_violent_share, p.property_share AS previous_property_share, "
    "c.violent_share - p.violent_share AS violent_shift, c.property_share - p.property_share AS property_shift "
    "FROM q c JOIN q p ON p.quarter = CAST(c.quarter - INTERVAL 3 MONTH AS DATE) AND p.area IS NOT DISTINCT FROM c.area "
    "WHERE c.total_count >= 20 AND p.total_count >= 20 "
    "AND (abs(c.violent_share - p.violent_share) >= 0.1 OR abs(c.property_share - p.property_share) >= 0.1)"
)


def block_hotspots(fact_with_address: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` block addresses per label (violent, property) by rows, ties
    by address; missing addresses (NULL or ``nan``) are left out.
    ``area_count`` is how many distinct areas the address was filed under."""
    addr = F.col("_100_block_address")
    usable = fact_with_address.where(F.col(LABEL).isin(TREND_LABELS) & addr.isNotNull() & (addr != "nan"))
    counts = usable.groupBy(LABEL, addr.alias("block_address")).agg(
        _count(), F.count_distinct("area").alias("area_count")
    )
    w = Window.partitionBy(LABEL).orderBy(F.col("offense_count").desc(), F.col("block_address"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


BLOCK_HOTSPOTS_SQL = (
    "SELECT * FROM (SELECT violent_or_property_category, block_address, offense_count, area_count, "
    "CAST(row_number() OVER (PARTITION BY violent_or_property_category ORDER BY offense_count DESC, block_address) "
    "AS INTEGER) AS rank FROM (SELECT violent_or_property_category, _100_block_address AS block_address, "
    "count(*) AS offense_count, count(DISTINCT mcpp) AS area_count FROM ("
    f"SELECT *, {LABEL_CASE_SQL} AS violent_or_property_category FROM ({REGULAR_ROWS_SQL}) "
    "WHERE report_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND report_datetime < TIMESTAMP '2026-10-01 00:00:00') "
    "WHERE violent_or_property_category IN ('violent', 'property') AND _100_block_address IS NOT NULL "
    "AND _100_block_address <> 'nan' GROUP BY 1, 2)) WHERE rank <= 20"
)
