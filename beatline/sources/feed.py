"""Landed feed pages: one row per fetch, with the raw response body.

A good page has status 200 and a body that is a JSON array of flat objects.
Decoding, validation and typing are JVM-side column expressions; a page is
one row, so its records are decoded by the task that reads that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.months import month_truncate
from beatline.schema import (
    DOUBLE_COLUMNS,
    OFFENSE_COLUMNS,
    RAW_RECORD_SCHEMA,
    TIMESTAMP_COLUMNS,
)

# Accepted text of typed values.
TIMESTAMP_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

VERDICT_OK = "ok"
VERDICT_EMPTY = "empty"


def _one_value(body: Column) -> Column:
    """Whether the whole body is one JSON value.

    JSON functions stop after the first value they read. Wrapped in an array and
    in an object, a body only parses to one value if nothing follows it.
    """
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"body":'), body, F.lit("}"))
    ).isNotNull()
    return F.coalesce(alone, F.lit(False))


def _array_length(body: Column) -> Column:
    """Element count when the whole body is one JSON array, else NULL."""
    return F.when(body.rlike(r"\]\s*\z"), F.when(_one_value(body), F.json_array_length(body)))


def with_verdict(pages: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``record_count`` to feed pages.

    The verdict is the first that applies: ``bad_status``, ``not_json``,
    ``error_object`` (an object with an ``error`` key), ``not_array``,
    ``empty`` or ``ok``. The full JSON parse only runs for bodies that are
    not arrays, which are small error payloads.
    """
    body = F.col("body")
    n = _array_length(body)
    trimmed = F.regexp_replace(body, r"^\s+|\s+$", "")
    parsed = F.call_function("try_parse_json", body)
    is_json = parsed.isNotNull() & _one_value(body)
    is_object = trimmed.startswith("{")
    has_error = F.coalesce(F.array_contains(F.json_object_keys(body), F.lit("error")), F.lit(False))
    verdict = (
        F.when(F.col("http_status") != 200, F.lit("bad_status"))
        .when(n == 0, F.lit(VERDICT_EMPTY))
        .when(n > 0, F.lit(VERDICT_OK))
        .when(~F.coalesce(is_json, F.lit(False)), F.lit("not_json"))
        .when(is_object & has_error, F.lit("error_object"))
        .otherwise(F.lit("not_array"))
    )
    return pages.withColumn("record_count", F.when(F.col("http_status") == 200, n).cast("bigint")).withColumn(
        "verdict", verdict
    ).withColumn("record_count", F.when(F.col("verdict").isin(VERDICT_OK, VERDICT_EMPTY), F.col("record_count")))


def good_pages(pages: DataFrame) -> DataFrame:
    """Pages with status 200 whose body is a JSON array (``[]`` included)."""
    return pages.where((F.col("http_status") == 200) & _array_length(F.col("body")).isNotNull())


def _elements(body: Column) -> Column:
    """The array's elements as records; one that is no object has no keys, so all its values are NULL.

    An array of objects is decoded at once. Spark gives up on the whole array if
    any element is something else; such a body is decoded element by element, by its
    variants or, where an object repeats a key, by the elements' texts.
    """

    def record(element: Column) -> Column:
        return F.struct(*(F.try_variant_get(element, f"$['{c}']", "string").alias(c) for c in OFFENSE_COLUMNS))

    at_once = F.from_json(body, T.ArrayType(RAW_RECORD_SCHEMA))
    variants = F.transform(F.from_json(body, T.ArrayType(T.VariantType())), record)
    texts = F.transform(F.from_json(body, T.ArrayType(T.StringType())), lambda e: F.from_json(e, RAW_RECORD_SCHEMA))
    return F.coalesce(at_once, variants, texts)


def decode_records(pages: DataFrame, keep=("page_id",)) -> DataFrame:
    """One row per array element of good pages: ``record_index`` and the
    17 declared keys as text. Absent keys and JSON nulls give NULL; unknown
    keys are dropped."""
    arr = _elements(F.col("body"))
    return (
        good_pages(pages)
        .select(*keep, F.posexplode(arr).alias("record_index", "rec"))
        .select(*keep, F.col("record_index").cast("int").alias("record_index"), *[F.col(f"rec.{c}").alias(c) for c in OFFENSE_COLUMNS])
    )


def _parsed(c: str) -> tuple[Column, Column]:
    """(typed value, ok flag) of one raw column."""
    raw = F.col(c)
    if c in TIMESTAMP_COLUMNS:
        value = F.when(raw.rlike(TIMESTAMP_RE), raw.try_cast("timestamp_ntz"))
    elif c in DOUBLE_COLUMNS:
        value = F.when(raw.rlike(DECIMAL_RE), raw.try_cast("double"))
    else:
        return raw, F.lit(True)
    return value, raw.isNull() | value.isNotNull()


def type_records(records: DataFrame, keep=("page_id", "record_index")) -> DataFrame:
    """Cast decoded records to the typed schema and list failing columns.

    Timestamps must read ``YYYY-MM-DDTHH:MM:SS`` with an optional 1-6 digit
    fraction and be a real calendar instant; coordinates must be decimal
    numbers; empty text is malformed. Strings pass unchanged. ``failed_columns``
    names the columns whose present value does not parse, in declared order
    (empty when the record is good).
    """
    typed, failed = [], []
    for c in OFFENSE_COLUMNS:
        value, ok = _parsed(c)
        typed.append(value.alias(c))
        if c in TIMESTAMP_COLUMNS or c in DOUBLE_COLUMNS:
            failed.append(F.when(~ok, F.lit(c)))
    failed_arr = F.filter(F.array(*failed), lambda x: x.isNotNull())
    extra = [c for c in records.columns if c not in OFFENSE_COLUMNS and c not in keep]
    return records.select(*keep, *typed, *extra, failed_arr.alias("failed_columns"), F.col("offense_id").alias("raw_offense_id"))


def typed_good(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("failed_columns") == 0).drop("failed_columns", "raw_offense_id")


def quarantined(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("failed_columns") > 0).select(
        "page_id", "record_index", F.col("raw_offense_id").alias("offense_id"), "failed_columns"
    )


def feed_records(pages: DataFrame) -> DataFrame:
    """Typed, well-formed records of good pages with page metadata and ``report_month``."""
    decoded = decode_records(pages, keep=("page_id", "fetched_at"))
    typed = type_records(decoded, keep=("page_id", "record_index"))
    return typed_good(typed).withColumn("report_month", month_truncate("report_datetime"))


def latest_versions(records: DataFrame) -> DataFrame:
    """One record per non-NULL ``offense_id``: the one from the page with the
    latest ``fetched_at``, ties to the larger ``page_id`` (then the later
    position in the page).

    A grouped ``max`` over a struct led by the ordering keys, so each task
    keeps only its local winner before the shuffle.
    """
    order = ["fetched_at", "page_id", "record_index"]
    rest = [c for c in records.columns if c not in order and c != "offense_id"]
    best = F.max(F.struct(*order, *rest)).alias("best")
    return (
        records.where(F.col("offense_id").isNotNull())
        .groupBy("offense_id")
        .agg(best)
        .select("offense_id", *[F.col(f"best.{c}").alias(c) for c in order + rest])
    )


# Reference SQL (DuckDB) for the feed decoding steps. ---------------------------------

_JSON_RECORD_TYPE = "[{" + ", ".join(f'"{c}": "VARCHAR"' for c in OFFENSE_COLUMNS) + "}]"

# Good pages, decoded: one row per array element with page metadata.
RAW_RECORDS_SQL = (
    "SELECT page_id, fetched_at, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS record_index, "
    "unnest(arr) AS r FROM (SELECT page_id, fetched_at, "
    f"json_transform(body, '{_JSON_RECORD_TYPE}') AS arr FROM feed_pages "
    "WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')"
)

JSON_RECORDS_SCAN_SQL = (
    "SELECT page_id, record_index, " + ", ".join(f"r.{c} AS {c}" for c in OFFENSE_COLUMNS) + f" FROM ({RAW_RECORDS_SQL})"
)


def _typed_sql() -> str:
    cols, bad = [], []
    for c in OFFENSE_COLUMNS:
        raw = f"r.{c}"
        if c in TIMESTAMP_COLUMNS:
            val = f"CASE WHEN regexp_full_match({raw}, '{TIMESTAMP_RE[1:-2]}') THEN try_cast(replace({raw}, 'T', ' ') AS TIMESTAMP) END"
        elif c in DOUBLE_COLUMNS:
            val = f"CASE WHEN regexp_full_match({raw}, '{DECIMAL_RE[1:-2]}') THEN try_cast({raw} AS DOUBLE) END"
        else:
            cols.append(f"{raw} AS {c}")
            continue
        cols.append(f"{val} AS {c}")
        bad.append(f"CASE WHEN {raw} IS NOT NULL AND ({val}) IS NULL THEN '{c}' END")
    failed = "[x for x in [" + ", ".join(bad) + "] if x IS NOT NULL]"
    return (
        f"SELECT page_id, fetched_at, record_index, r.offense_id AS raw_offense_id, {', '.join(cols)}, "
        f"{failed} AS failed_columns FROM ({RAW_RECORDS_SQL})"
    )


# Every decoded record with typed values and its failing columns.
TYPED_RECORDS_SQL = _typed_sql()

TYPED_CAST_SQL = (
    "SELECT page_id, record_index, " + ", ".join(OFFENSE_COLUMNS) + f" FROM ({TYPED_RECORDS_SQL}) "
    "WHERE len(failed_columns) = 0"
)

RECORD_QUARANTINE_SQL = (
    f"SELECT page_id, record_index, raw_offense_id AS offense_id, failed_columns FROM ({TYPED_RECORDS_SQL}) "
    "WHERE len(failed_columns) > 0"
)

# Good typed records with their report month.
GOOD_RECORDS_SQL = (
    f"SELECT *, CAST(date_trunc('month', report_datetime) AS DATE) AS report_month FROM ({TYPED_RECORDS_SQL}) "
    "WHERE len(failed_columns) = 0"
)

# The winning (latest) record of each offense id.
WINNING_RECORDS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY offense_id "
    f"ORDER BY fetched_at DESC, page_id DESC, record_index DESC) AS rn FROM ({GOOD_RECORDS_SQL}) "
    "WHERE offense_id IS NOT NULL) WHERE rn = 1"
)
