"""Data-quality audits of the lake and the landed feed.

The lake is dirty: repeated rows, corrected versions under one id, the text
``nan`` for missing strings, rows stored under another month's object,
case and space variants in labels, zeroed coordinates. These audits measure
each problem as a grouped aggregate with map-side combining; none collects a
group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.classify import OFFENSE_RULES, classify_normalized
from beatline.operators.sql_common import LABEL_CASE_SQL, REGULAR_ROWS_SQL
from beatline.operators.transforms import max_before
from beatline.schema import LABEL, OFFENSE_COLUMNS, OFFENSE_SCHEMA, STRING_COLUMNS
from beatline.settings import DEFAULT_BBOX
from beatline.sources.lake import file_month, is_regular_file


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def _row_struct():
    return F.struct(*[F.col(c) for c in OFFENSE_COLUMNS])


def row_digest(fields=OFFENSE_SCHEMA.fields):
    """SHA-256 of a row's columns, by default the 17 of an offense; equal rows have equal ones (NULL equals NULL, -0.0 equals 0.0)."""
    values = [F.col(f.name) + 0.0 if f.dataType.typeName() == "double" else F.col(f.name) for f in fields]
    return F.unhex(F.sha2(F.to_json(F.array(*[v.cast("string") for v in values])), 256))


def short_digest(fields=OFFENSE_SCHEMA.fields):
    """The first 16 bytes of ``row_digest``: enough to tell rows apart, and half as much to move."""
    return F.substring(row_digest(fields), 1, 16)


def duplicate_offense_audit(regular: DataFrame) -> DataFrame:
    """Ids on two or more regular rows: rows, distinct versions over the 17
    columns (NULL equals NULL) and distinct lake objects.

    Repeated ids are rare, so a light count per id (id and count only)
    finds them first; the distinct counts then run on the rows of those ids
    alone. Rows move as digests, which are much smaller. The repeated-id set is
    joined back with adaptive execution, which broadcasts it only when its
    measured size is below the broadcast threshold.
    """
    with_id = regular.where(F.col("offense_id").isNotNull())
    repeated = with_id.groupBy("offense_id").agg(_count("row_count")).where(F.col("row_count") >= 2)
    versions = with_id.select("offense_id", "lake_file", row_digest().alias("version"))
    rows = versions.join(repeated.select("offense_id"), "offense_id", "left_semi")
    return rows.groupBy("offense_id").agg(
        _count("row_count"),
        F.count_distinct("version").alias("distinct_versions"),
        F.count_distinct("lake_file").alias("file_count"),
    )


_ROW_TUPLE_SQL = "(" + ", ".join(OFFENSE_COLUMNS) + ")"

DUPLICATE_OFFENSE_AUDIT_SQL = (
    f"SELECT offense_id, count(*) AS row_count, count(DISTINCT {_ROW_TUPLE_SQL}) AS distinct_versions, "
    f"count(DISTINCT lake_file) AS file_count FROM ({REGULAR_ROWS_SQL}) WHERE offense_id IS NOT NULL "
    "GROUP BY 1 HAVING count(*) >= 2"
)


def self_join_fanout_audit(labeled: DataFrame) -> DataFrame:
    """For repeated ids: rows k, rows the id self-join gives (k*k), the extra
    rows and how many labels the id's rows carry."""
    out = labeled.where(F.col("offense_id").isNotNull()).groupBy("offense_id").agg(
        _count("row_count"), F.count_distinct(LABEL).alias("distinct_labels")
    )
    k = F.col("row_count")
    return out.where(k >= 2).select(
        "offense_id", "row_count", (k * k).alias("joined_rows"), (k * k - k).alias("extra_rows"), "distinct_labels"
    )


SELF_JOIN_FANOUT_AUDIT_SQL = (
    "SELECT offense_id, count(*) AS row_count, count(*) * count(*) AS joined_rows, "
    "count(*) * count(*) - count(*) AS extra_rows, "
    f"count(DISTINCT {LABEL_CASE_SQL}) AS distinct_labels FROM ({REGULAR_ROWS_SQL}) "
    "WHERE offense_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"
)


def lake_file_audit(lake: DataFrame) -> DataFrame:
    """Per lake object: regular or not, the month its name gives, rows, rows
    without report time and rows outside the named month."""
    fm = file_month("lake_file")
    rm = F.trunc(F.to_date("report_datetime"), "month")
    per_file = lake.select("lake_file", "report_datetime", fm.alias("file_month"), rm.alias("_rm"))
    out = per_file.groupBy("lake_file").agg(
        F.first("file_month").alias("file_month"),
        _count("row_count"),
        F.count(F.when(F.col("report_datetime").isNull(), 1)).alias("null_report_rows"),
        F.count(
            F.when(F.col("file_month").isNotNull() & F.col("_rm").isNotNull() & (F.col("_rm") != F.col("file_month")), 1)
        ).alias("rows_outside_month"),
    )
    return out.select("lake_file", is_regular_file("lake_file").alias("is_regular"), "file_month", "row_count",
                      "null_report_rows", "rows_outside_month")


_FILE_MONTH_SQL = (
    "CASE WHEN regexp_extract(lake_file, '^.*(?:offenses_|manual_fix_)(\\d{4}-\\d{1,2})', 1) = '' THEN NULL "
    "ELSE CAST(try_strptime(regexp_extract(lake_file, '^.*(?:offenses_|manual_fix_)(\\d{4}-\\d{1,2})', 1) || '-01', "
    "'%Y-%m-%d') AS DATE) END"
)

LAKE_FILE_AUDIT_SQL = (
    "SELECT lake_file, starts_with(lake_file, 'offense_data/offenses_') AND suffix(lake_file, '.parquet') AS is_regular, "
    "any_value(fm) AS file_month, count(*) AS row_count, "
    "count(*) FILTER (WHERE report_datetime IS NULL) AS null_report_rows, "
    "count(*) FILTER (WHERE fm IS NOT NULL AND report_datetime IS NOT NULL "
    "AND CAST(date_trunc('month', report_datetime) AS DATE) <> fm) AS rows_outside_month "
    f"FROM (SELECT *, {_FILE_MONTH_SQL} AS fm FROM offense_lake) GROUP BY lake_file"
)


def lake_month_mismatch(regular: DataFrame) -> DataFrame:
    """Regular rows whose report month differs from the month their object names."""
    rm = F.trunc(F.to_date("report_datetime"), "month")
    rows = regular.select("offense_id", "report_number", "report_datetime", "lake_file",
                          file_month("lake_file").alias("file_month"), rm.alias("report_month"))
    return rows.where(F.col("report_month").isNotNull() & ~F.col("report_month").eqNullSafe(F.col("file_month")))


LAKE_MONTH_MISMATCH_SQL = (
    "SELECT offense_id, report_number, report_datetime, lake_file, fm AS file_month, rm AS report_month FROM ("
    f"SELECT *, {_FILE_MONTH_SQL} AS fm, CAST(date_trunc('month', report_datetime) AS DATE) AS rm "
    f"FROM ({REGULAR_ROWS_SQL})) WHERE rm IS NOT NULL AND rm IS DISTINCT FROM fm"
)


def column_null_profile(staged: DataFrame) -> DataFrame:
    """Per month and column: rows, NULLs, the text ``nan`` and blank text.

    One aggregate computes all 17 x 3 counters per month; the wide row is
    then unpivoted to one row per column.
    """
    aggs = [_count("row_count")]
    for c in OFFENSE_COLUMNS:
        col = F.col(c)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"n__{c}"))
        if c in STRING_COLUMNS:
            aggs.append(F.count(F.when(col == "nan", 1)).alias(f"a__{c}"))
            aggs.append(F.count(F.when(F.trim(F.regexp_replace(col, r"\s", " ")) == "", 1)).alias(f"b__{c}"))
    wide = staged.groupBy("report_month").agg(*aggs)
    zero = F.lit(0).cast("bigint")
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n__{c}").alias("null_count"),
            (F.col(f"a__{c}") if c in STRING_COLUMNS else zero).alias("nan_count"),
            (F.col(f"b__{c}") if c in STRING_COLUMNS else zero).alias("blank_count"),
        )
        for c in OFFENSE_COLUMNS
    ]
    return wide.select("report_month", "row_count", F.explode(F.array(*entries)).alias("e")).select(
        "report_month", "e.column_name", "row_count", "e.null_count", "e.nan_count", "e.blank_count"
    )


def _null_profile_sql() -> str:
    parts = []
    for c in OFFENSE_COLUMNS:
        if c in STRING_COLUMNS:
            nan = f"count(*) FILTER (WHERE {c} = 'nan')"
            blank = f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$'))"
        else:
            nan = blank = "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT CAST(date_trunc('month', report_datetime) AS DATE) AS report_month, '{c}' AS column_name, "
            f"count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, {nan} AS nan_count, "
            f"{blank} AS blank_count FROM ({REGULAR_ROWS_SQL}) GROUP BY 1"
        )
    return " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def coordinate_quality(staged: DataFrame, bbox=DEFAULT_BBOX) -> DataFrame:
    """Per area: rows with missing, zeroed or out-of-box coordinates, and usable ones."""
    lat_lo, lat_hi, lon_lo, lon_hi = bbox
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    zeroed = ~missing & (lat == 0.0) & (lon == 0.0)
    inside = lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
    outside = ~missing & ~zeroed & ~inside
    out = staged.groupBy(F.col("mcpp").alias("area")).agg(
        _count("row_count"),
        F.count(F.when(missing, 1)).alias("missing"),
        F.count(F.when(zeroed, 1)).alias("zeroed"),
        F.count(F.when(outside, 1)).alias("outside"),
    )
    return out.withColumn("usable", F.col("row_count") - F.col("missing") - F.col("zeroed") - F.col("outside"))


COORDINATE_QUALITY_SQL = (
    "SELECT area, row_count, missing, zeroed, outside, row_count - missing - zeroed - outside AS usable FROM ("
    "SELECT mcpp AS area, count(*) AS row_count, "
    "count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing, "
    "count(*) FILTER (WHERE latitude = 0.0 AND longitude = 0.0) AS zeroed, "
    "count(*) FILTER (WHERE NOT (latitude = 0.0 AND longitude = 0.0) "
    "AND NOT (latitude BETWEEN 45.3 AND 45.7 AND longitude BETWEEN -121.9 AND -121.4)) AS outside "
    f"FROM ({REGULAR_ROWS_SQL}) GROUP BY 1)"
)


def label_normalization_audit(labeled: DataFrame) -> DataFrame:
    """Label text combinations whose exact label differs from the label after
    trimming and ignoring case."""
    norm = classify_normalized()
    rows = labeled.select("offense_parent_group", "offense", F.col(LABEL).alias("label"), norm.alias("normalized_label"))
    return rows.where(F.col("label") != F.col("normalized_label")).groupBy(
        "offense_parent_group", "offense", "label", "normalized_label"
    ).agg(_count("row_count"))


def _normalized_case_sql() -> str:
    parts = []
    for col, val, label in OFFENSE_RULES:
        parts.append(
            f"WHEN {col} IS NOT NULL AND {col} <> 'nan' AND "
            f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) = '{val.upper()}' THEN '{label}'"
        )
    return "CASE " + " ".join(parts) + " ELSE 'other' END"


LABEL_NORMALIZATION_AUDIT_SQL = (
    "SELECT offense_parent_group, offense, label, normalized_label, count(*) AS row_count FROM ("
    f"SELECT offense_parent_group, offense, {LABEL_CASE_SQL} AS label, {_normalized_case_sql()} AS normalized_label "
    f"FROM ({REGULAR_ROWS_SQL})) WHERE label <> normalized_label GROUP BY 1, 2, 3, 4"
)


def offense_code_consistency(staged: DataFrame) -> DataFrame:
    """Per offense code: rows, distinct offenses, the dominant offense (most
    rows, ties by name) and rows naming another offense.

    Two aggregates: rows per (code, offense), then per code, where the
    dominant offense is the minimum of (-rows, name).
    """
    pairs = staged.groupBy("offense_code", "offense").agg(_count("_n"))
    named = F.col("offense").isNotNull()
    per_code = pairs.groupBy("offense_code").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.when(named, 1)).alias("offense_variants"),
        F.min(F.when(named, F.struct((-F.col("_n")).alias("k"), F.col("offense").alias("o")))).alias("_dom"),
        F.sum(F.when(named, F.col("_n")).otherwise(0)).alias("_named"),
    )
    return per_code.select(
        "offense_code",
        F.col("row_count").cast("bigint"),
        F.col("offense_variants").cast("bigint"),
        F.col("_dom.o").alias("dominant_offense"),
        (F.col("_named") + F.coalesce(F.col("_dom.k"), F.lit(0))).cast("bigint").alias("disagreeing_rows"),
    )


OFFENSE_CODE_CONSISTENCY_SQL = (
    f"WITH p AS (SELECT offense_code, offense, count(*) AS n FROM ({REGULAR_ROWS_SQL}) GROUP BY 1, 2), "
    "d AS (SELECT offense_code, offense AS dominant_offense, n AS dn FROM (SELECT *, row_number() OVER "
    "(PARTITION BY offense_code ORDER BY n DESC, offense ASC) AS r FROM p WHERE offense IS NOT NULL) WHERE r = 1) "
    "SELECT p.offense_code, CAST(sum(p.n) AS BIGINT) AS row_count, count(p.offense) AS offense_variants, "
    "any_value(d.dominant_offense) AS dominant_offense, "
    "CAST(coalesce(sum(p.n) FILTER (WHERE p.offense IS NOT NULL), 0) - coalesce(any_value(d.dn), 0) AS BIGINT) "
    "AS disagreeing_rows FROM p LEFT JOIN d ON p.offense_code IS NOT DISTINCT FROM d.offense_code GROUP BY p.offense_code"
)


def report_consistency(staged: DataFrame) -> DataFrame:
    """Reports whose offense rows disagree on report time or area.

    Few do. The least and greatest values of each report find them first; the
    distinct counts, which need a copy of each row for each count, then run on
    the rows of those reports alone.
    """
    rows = staged.where(F.col("report_number").isNotNull()).select("report_number", "report_datetime", "mcpp")
    differs = [F.coalesce(F.min(c) < F.max(c), F.lit(False)).alias(c) for c in ("report_datetime", "mcpp")]
    found = rows.groupBy("report_number").agg(*differs).where("report_datetime OR mcpp").select("report_number")
    return rows.join(found, "report_number", "left_semi").groupBy("report_number").agg(
        _count("offense_rows"),
        F.count_distinct("report_datetime").alias("report_times"),
        F.count_distinct("mcpp").alias("areas"),
    )


REPORT_CONSISTENCY_SQL = (
    "SELECT * FROM (SELECT report_number, count(*) AS offense_rows, count(DISTINCT report_datetime) AS report_times, "
    f"count(DISTINCT mcpp) AS areas FROM ({REGULAR_ROWS_SQL}) WHERE report_number IS NOT NULL GROUP BY 1) "
    "WHERE report_times > 1 OR areas > 1"
)


def truncated_pages(pages_with_verdict: DataFrame) -> DataFrame:
    """Good pages whose record count reached the row limit sent with the request."""
    return pages_with_verdict.where(
        F.col("verdict").isin("ok", "empty") & (F.col("record_count") >= F.col("row_limit"))
    ).select("page_id", "requested_from", "requested_to", "row_limit", "record_count")


TRUNCATED_PAGE_CHECK_SQL = (
    "SELECT page_id, requested_from, requested_to, row_limit, CAST(json_array_length(body) AS BIGINT) AS record_count "
    "FROM feed_pages WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' "
    "AND json_array_length(body) >= row_limit"
)

PAYLOAD_VALIDATION_SQL = (
    "SELECT page_id, verdict, CASE WHEN verdict IN ('ok', 'empty') THEN CAST(json_array_length(body) AS BIGINT) END "
    "AS record_count, CASE WHEN verdict IN ('ok', 'empty') THEN json_array_length(body) >= row_limit END "
    "AS maybe_truncated FROM (SELECT *, CASE WHEN http_status <> 200 THEN 'bad_status' "
    "WHEN body = '' OR NOT json_valid(body) THEN 'not_json' "
    "WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.error') THEN 'error_object' "
    "WHEN json_type(body) <> 'ARRAY' THEN 'not_array' "
    "WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'ok' END AS verdict FROM feed_pages)"
)


def payload_validation(pages_with_verdict: DataFrame) -> DataFrame:
    return pages_with_verdict.select(
        "page_id",
        "verdict",
        "record_count",
        F.when(F.col("record_count").isNotNull(), F.col("record_count") >= F.col("row_limit")).alias("maybe_truncated"),
    )


__all__ = [
    "duplicate_offense_audit",
    "self_join_fanout_audit",
    "lake_file_audit",
    "lake_month_mismatch",
    "column_null_profile",
    "coordinate_quality",
    "label_normalization_audit",
    "offense_code_consistency",
    "report_consistency",
    "truncated_pages",
    "payload_validation",
    "feed_month_coverage",
]


def feed_month_coverage(pages_with_verdict: DataFrame, months: DataFrame, partitions: int | None = None) -> DataFrame:
    """Whether the good pages' request ranges cover each month without gaps.

    Each good page's ``[from, to)`` range is split over the months it touches
    and clipped to them; within a month the clipped ranges, ordered by start,
    leave a gap where a start lies past the furthest end before it. ``months``
    (one ``report_month`` per row) lists the months to judge; a month no
    page touches is uncovered from its first instant.
    """
    from beatline.functions.months import parse_bound

    good = pages_with_verdict.where(F.col("verdict").isin("ok", "empty")).select(
        "page_id", parse_bound("requested_from").alias("lo"), parse_bound("requested_to").alias("hi")
    ).where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") < F.col("hi")))
    first = F.trunc(F.to_date("lo"), "month")
    last = F.trunc(F.to_date(F.col("hi") - F.expr("INTERVAL 1 MICROSECOND")), "month")
    spans = good.select("page_id", "lo", "hi", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    m_lo = F.col("report_month").cast("timestamp_ntz")
    m_hi = F.add_months("report_month", 1).cast("timestamp_ntz")
    clipped = spans.select(
        "report_month", "page_id", F.greatest("lo", m_lo).alias("a"), F.least("hi", m_hi).alias("b")
    )
    # the furthest end among the ranges starting earlier in the month, from a
    # distributed running maximum, so a month with many pages spans many tasks
    reached = max_before(clipped, "report_month", ["a", "b", "page_id"], "b", partitions=partitions, name="_before")
    reach = F.coalesce(F.col("_before"), m_lo)
    marked = reached.withColumn("_gap", F.when(F.col("a") > reach, reach))
    per_month = marked.groupBy("report_month").agg(
        F.count_distinct("page_id").alias("good_pages"),
        F.min("_gap").alias("_first_gap"),
        F.max("b").alias("_reach"),
    )
    out = months.select("report_month").join(per_month, "report_month", "left")
    tail_gap = F.when(F.col("_reach").isNull() | (F.col("_reach") < m_hi), F.coalesce(F.col("_reach"), m_lo))
    uncovered = F.coalesce(F.col("_first_gap"), tail_gap)
    return out.select(
        "report_month",
        F.coalesce(F.col("good_pages"), F.lit(0)).cast("bigint").alias("good_pages"),
        uncovered.isNull().alias("covered"),
        uncovered.alias("uncovered_from"),
    )
