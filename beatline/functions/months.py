"""Calendar-month expressions.

Months are first-of-month ``DATE`` values. Timestamps are zone-less
(``TIMESTAMP_NTZ``), so truncation goes through ``DATE`` and never through a
time zone: ``date_trunc`` would return a zoned timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.settings import to_date

# Bound formats a feed request may carry.
_MONTH_RE = r"^\d{4}-\d{1,2}\z"
_DAY_RE = r"^\d{4}-\d{2}-\d{2}\z"
_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_truncate(ts) -> Column:
    """First day of the timestamp's calendar month, as a DATE (NULL stays NULL)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def parse_month(text) -> Column:
    """``YYYY-M`` or ``YYYY-MM`` to the month's first day; anything else to NULL."""
    c = _col(text)
    return F.when(c.rlike(_MONTH_RE), F.call_function("try_to_date", c, F.lit("yyyy-M")))


def parse_bound(text) -> Column:
    """A request bound as an instant.

    ``YYYY-M``/``YYYY-MM`` is 00:00 on the month's first day, ``YYYY-MM-DD``
    00:00 that day and ``YYYY-MM-DDTHH:MM:SS`` that instant. Other text and
    impossible dates give NULL.
    """
    c = _col(text)
    return (
        F.when(c.rlike(_MONTH_RE), F.call_function("try_to_date", c, F.lit("yyyy-M")).cast("timestamp_ntz"))
        .when(c.rlike(_DAY_RE), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")).cast("timestamp_ntz"))
        .when(c.rlike(_INSTANT_RE), c.try_cast("timestamp_ntz"))
    )


def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal. Built from text, because a Python
    ``datetime`` literal is read in the process's zone and then shifted by
    the session's zone on the way to ``TIMESTAMP_NTZ``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_shift(month, n: int) -> Column:
    """The month ``n`` calendar months away, across year ends."""
    return F.add_months(_col(month), n)


def month_labels(month) -> dict[str, Column]:
    """Text labels of a month and the name of its lake file (always zero-padded)."""
    m = _col(month)
    year_month = F.date_format(m, "yyyy-MM")
    return {
        "year_month": year_month,
        "year": F.date_format(m, "yyyy"),
        "month": F.date_format(m, "MM"),
        "month_unpadded": F.month(m).cast("string"),
        "file_name": F.concat(F.lit("offense_data/offenses_"), year_month, F.lit(".parquet")),
    }


def first_of_month(day) -> dt.date:
    d = to_date(day)
    return d.replace(day=1)


def add_months(month: dt.date, n: int) -> dt.date:
    k = month.year * 12 + month.month - 1 + n
    return dt.date(k // 12, k % 12 + 1, 1)


def reporting_period(as_of) -> tuple[dt.date, dt.date]:
    """Dashboard period: 1 January of the year before ``as_of`` up to, not
    including, the first day of ``as_of``'s month (the open month)."""
    d = to_date(as_of)
    return dt.date(d.year - 1, 1, 1), d.replace(day=1)


def between_months(ts, month_col, start: dt.date, end: dt.date) -> Column:
    """Half-open ``[start, end)`` on a report time, repeated on the month
    column so that partitioned tables prune their partitions."""
    t = _col(ts)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    cond = (t >= ntz(lo)) & (t < ntz(hi))
    if month_col is not None:
        m = _col(month_col)
        cond = cond & (m >= F.lit(start)) & (m < F.lit(end))
    return cond


def month_calendar(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """One row per month in ``[start, end_exclusive)``; empty when start >= end.

    The calendar is tiny (one row per month) and derived from the arguments.
    """
    start, end_exclusive = first_of_month(start), first_of_month(end_exclusive)
    months = []
    m = start
    while m < end_exclusive:
        months.append((m,))
        m = add_months(m, 1)
    return spark.createDataFrame(months, "report_month date")


def _bound_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_MONTH_RE[1:-2]}') THEN try_strptime({col} || '-01', '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '{_DAY_RE[1:-2]}') THEN try_strptime({col}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '{_INSTANT_RE[1:-2]}') THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') END"
    )


# Reference SQL (DuckDB): request bounds of each landed page as instants.
MONTH_PARSE_SQL = (
    f"SELECT page_id, {_bound_sql('requested_from')} AS from_ts, {_bound_sql('requested_to')} AS to_ts, "
    f"CAST(date_trunc('month', {_bound_sql('requested_from')}) AS DATE) AS from_month FROM feed_pages"
)
