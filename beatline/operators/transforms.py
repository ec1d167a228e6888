"""Row-level transforms of offense records: labels, projections, filters,
the id self-join and ordered positions within a month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.classify import classify
from beatline.functions.months import add_months, between_months, first_of_month, reporting_period
from beatline.operators.sql_common import ALL_FACT_ROWS_SQL, FACT_ROWS_SQL, LABEL_CASE_SQL, REGULAR_ROWS_SQL
from beatline.schema import FACT_COLUMNS, LABEL, OFFENSE_COLUMNS
from beatline.settings import SORTED_PARTITION_BYTES, ensure_checkpoint_dir, partitions_for, to_date


def label_rows(df: DataFrame) -> DataFrame:
    """Add ``violent_or_property_category`` computed from the row's own values."""
    return df.withColumn(LABEL, classify())


def fact_projection(labeled: DataFrame, keep_month: bool = False) -> DataFrame:
    """The ten published columns; ``mcpp`` is published as ``area``.
    One row out per row in."""
    cols = [F.col("mcpp").alias("area") if c == "area" else F.col(c) for c in FACT_COLUMNS]
    if keep_month:
        cols.append(F.col("report_month"))
    return labeled.select(*cols)


def fact_rows(staged: DataFrame) -> DataFrame:
    """Fact rows with ``report_month`` from staged rows (17 columns + month)."""
    return fact_projection(label_rows(staged), keep_month=True)


def month_range_filter(df: DataFrame, month) -> DataFrame:
    """Rows reported in ``[month start, next month start)``; NULL times never match."""
    start = first_of_month(month)
    return df.where(between_months("report_datetime", None, start, add_months(start, 1)))


def reporting_period_filter(fact: DataFrame, as_of) -> DataFrame:
    """Rows in the dashboard period. The bound is repeated on ``report_month``
    so a month-partitioned table prunes its partitions."""
    start, end = reporting_period(as_of)
    month_col = "report_month" if "report_month" in fact.columns else None
    return fact.where(between_months("report_datetime", month_col, start, end))


# Copies of a row that one task writes out at a time.
COPIES_PER_BLOCK = 1_000
# Ids on more than this share of all rows are frequent; there are at most as many of them as fit into the whole.
FREQUENT_SHARE = 0.01


def with_labels_of_id(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row with every label of its id.

    One pass over the id column names the frequent ids. Their rows are dealt over as many places
    as there are shuffle partitions, with their few labels at each, so no id is joined in one task.
    """
    frequent = rows.stat.freqItems(["offense_id"], FREQUENT_SHARE).first()[0] or []
    places = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.col("offense_id").isin(frequent)
    first = F.lit(0).cast("long")
    own = F.when(hot, F.monotonically_increasing_id() % places).otherwise(first)
    every = F.when(hot, F.sequence(first, F.lit(places - 1).cast("long"))).otherwise(F.array(first))
    dealt = labels.withColumn("_place", F.explode(every))
    return rows.withColumn("_place", own).join(dealt, ["offense_id", "_place"]).drop("_place")


def category_self_join(labeled: DataFrame) -> DataFrame:
    """The original staging join: every row of an id paired with the label of
    every row of the same id (k rows give k*k; NULL ids give none).

    The label side is first reduced to ``(offense_id, label, count)`` - at most
    three rows per id - so the join never pairs raw rows; each row is then
    repeated once per row of the id carrying that label.
    """
    known = labeled.where(F.col("offense_id").isNotNull())
    labels = known.groupBy("offense_id", F.col(LABEL).alias("_label")).agg(F.count(F.lit(1)).alias("_n"))
    joined = with_labels_of_id(known.drop(LABEL), labels)
    # a hot id's copies are cut into blocks, dealt evenly over tasks, and only then written out
    starts = F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES_PER_BLOCK).cast("long"))
    blocks = joined.withColumn("_start", F.explode(starts)).hint("rebalance")
    last = F.least(F.col("_n"), F.col("_start") + COPIES_PER_BLOCK) - 1
    repeated = blocks.withColumn("_rep", F.explode(F.sequence(F.col("_start"), last)))
    return repeated.withColumn(LABEL, F.col("_label")).select(
        *[F.col("mcpp").alias("area") if c == "area" else F.col(c) for c in FACT_COLUMNS]
    )


def _order_expr(c, nulls_first: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def positions(
    df: DataFrame,
    group: str,
    order: list,
    nulls_first: bool = False,
    partitions: int | None = None,
    name: str = "position",
    total: str | None = None,
) -> DataFrame:
    """1-based place of each row within its ``group`` by ``order`` ascending;
    with ``total``, also the group's row count in a column of that name.

    Rows equal in every ``order`` key are ordered by their remaining columns,
    so the numbering is fully determined up to identical rows.

    Distributed: rows are range-partitioned on ``(group, *order, rest, tie)``
    and sorted within partitions, so a large or skewed group spreads over
    many tasks; ``tie`` is the row's id before the shuffle, which splits even
    identical rows. Each row's index inside its partition comes from
    ``monotonically_increasing_id``; a small table of per-(partition, group)
    spans - a range partition holds a contiguous slice of the order, so at
    most partitions + groups rows - gives each partition's offset within each
    group. The numbered rows are checkpointed so both
    passes see the same layout.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or partitions_for(df)
    rest = [c for c in df.columns if c != group and c not in order]
    keys = (
        [_order_expr(group, nulls_first)]
        + [_order_expr(c, nulls_first) for c in order + rest]
        + [F.col("_tie").asc()]
    )
    numbered = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_mid", "_tie")
        .checkpoint(eager=True)
    )
    spans = numbered.groupBy("_part", F.col(group).alias("_g")).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    w = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).withColumnRenamed("_part", "_p")
    extra = []
    if total:
        spans = spans.withColumn("_total", F.sum("_cnt").over(Window.partitionBy("_g")))
        extra.append(F.col("_total").cast("bigint").alias(total))
    cond = (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g"))
    joined = numbered.join(spans, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_idx") - F.col("_first") + F.col("_before") + 1).cast("bigint").alias(name),
        *extra,
    )


def max_before(
    df: DataFrame,
    group: str,
    order: list,
    value: str,
    partitions: int | None = None,
    name: str = "max_before",
) -> DataFrame:
    """For each row, the largest ``value`` among the rows before it in its
    ``group`` by ``order`` ascending (NULL for the first row of a group).
    Rows equal in every ``order`` key come in an arbitrary but fixed order.

    Distributed like ``positions``: rows are range-partitioned on
    ``(group, *order, tie)``, so a large group spreads over many tasks. A
    window over each (partition, group) slice - never larger than one range
    partition - gives the running maximum inside the slice; the maximum of
    every earlier slice of the group comes from a small table of
    per-(partition, group) maxima (at most partitions + groups rows), which
    is broadcast back. The partitioned rows are checkpointed so both passes
    see the same layout.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or partitions_for(df)
    keys = [_order_expr(group, False)] + [_order_expr(c, False) for c in order] + [F.col("_tie").asc()]
    parted = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part", group).orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    spans = parted.groupBy("_part", F.col(group).alias("_g")).agg(F.max(value).alias("_slice_max"))
    earlier = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(F.col("_part").alias("_p"), "_g", F.max("_slice_max").over(earlier).alias("_carry"))
    cond = (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g"))
    joined = parted.withColumn("_local", F.max(value).over(local)).join(F.broadcast(spans), cond, "inner")
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(name))


def report_time_positions(staged: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows with a report time, numbered within their month by report time then offense id."""
    rows = staged.where(F.col("report_datetime").isNotNull())
    return positions(rows, "report_month", ["report_datetime", "offense_id"], nulls_first=False, partitions=partitions)


def monthly_row_cap(staged: DataFrame, n: int, partitions: int | None = None) -> DataFrame:
    """The earliest ``n`` rows of each month by report time, offense id.

    Counts per hour tell in which hour a month's ``n``-th row lies. Only rows up
    to the end of that hour are sorted and numbered; the counts read a single column.
    """
    hour = F.date_trunc("hour", "report_datetime").cast("timestamp_ntz")
    hours = staged.where(F.col("report_datetime").isNotNull()).groupBy("report_month", hour.alias("_hour")).count()
    earlier = Window.partitionBy("report_month").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    reached = hours.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).where(F.col("_before") < n)
    last = reached.groupBy("report_month").agg(F.max("_hour").alias("_last"))
    early = staged.join(last, "report_month").where(hour <= F.col("_last")).select(*staged.columns)
    return report_time_positions(early, partitions).where(F.col("position") <= n)


def cluster_positions(staged: DataFrame, keys=("mcpp", "offense_parent_group"), partitions: int | None = None) -> DataFrame:
    """Rows numbered within their month by the cluster keys, NULLs first."""
    return positions(staged, "report_month", list(keys), nulls_first=True, partitions=partitions)


def month_order(keys) -> list[Column]:
    """The order of stored rows: by month, then by the cluster keys, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in ("report_month", *keys)]


def cluster_sort(df: DataFrame, keys, partitions: int | None = None) -> DataFrame:
    """Lay out rows for a month-partitioned write: range-partition on
    ``(report_month, *keys)`` plus the row's id before the shuffle, so even a
    hot key of identical rows splits across tasks, then sort each task's rows
    by the same keys (NULLs first). Each written file then holds one sorted
    slice of a month."""
    n = partitions or partitions_for(df, SORTED_PARTITION_BYTES)
    order = month_order(keys)
    return (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *order, F.col("_tie"))
        .sortWithinPartitions(*order, F.col("_tie"))
        .drop("_tie")
    )


def in_months(month_col: str, months: list[dt.date]) -> Column:
    """Whether the month is listed; None stands for rows without a month."""
    listed = F.coalesce(F.col(month_col).isin([to_date(m) for m in months if m is not None]), F.lit(False))
    return listed | F.col(month_col).isNull() if None in months else listed


__all__ = [
    "label_rows",
    "fact_projection",
    "fact_rows",
    "month_range_filter",
    "reporting_period_filter",
    "category_self_join",
    "positions",
    "report_time_positions",
    "monthly_row_cap",
    "cluster_positions",
    "cluster_sort",
    "in_months",
]


# Reference SQL (DuckDB) for the row transforms. ------------------------------------

_COLS = ", ".join(OFFENSE_COLUMNS)
_FACT_COLS = ", ".join(FACT_COLUMNS)

CLASSIFY_OFFENSE_SQL = f"SELECT {_COLS}, {LABEL_CASE_SQL} AS violent_or_property_category FROM ({REGULAR_ROWS_SQL})"
FACT_PROJECTION_SQL = f"SELECT {_FACT_COLS} FROM ({ALL_FACT_ROWS_SQL})"
REPORTING_PERIOD_FILTER_SQL = f"SELECT {_FACT_COLS}, report_month FROM ({FACT_ROWS_SQL})"
MONTH_RANGE_FILTER_SQL = (
    f"SELECT {_COLS}, lake_file FROM ({REGULAR_ROWS_SQL}) "
    "WHERE report_datetime >= TIMESTAMP '2026-05-01' AND report_datetime < TIMESTAMP '2026-06-01'"
)
MONTHLY_UNION_SQL = f"SELECT {_COLS}, lake_file FROM ({REGULAR_ROWS_SQL})"
MONTH_TRUNCATE_SQL = (
    f"SELECT offense_id, report_datetime, CAST(date_trunc('month', report_datetime) AS DATE) AS report_month "
    f"FROM ({REGULAR_ROWS_SQL})"
)
CATEGORY_SELF_JOIN_SQL = (
    "WITH labeled AS (SELECT *, " + LABEL_CASE_SQL + f" AS lab FROM ({REGULAR_ROWS_SQL})) "
    "SELECT a.report_number, a.offense_id, a.report_datetime, a.crime_against_category, a.offense_parent_group, "
    "a.offense, b.lab AS violent_or_property_category, a.mcpp AS area, a.longitude, a.latitude "
    "FROM labeled a JOIN labeled b ON a.offense_id = b.offense_id"
)
_REST_LAST = ", ".join(f"{c} NULLS LAST" for c in OFFENSE_COLUMNS if c not in ("report_datetime", "offense_id"))
_STAGED_COLS = OFFENSE_COLUMNS + ["report_month"]

REPORT_TIME_SORT_SQL = (
    "SELECT offense_id, report_number, report_datetime, report_month, row_number() OVER (PARTITION BY report_month "
    f"ORDER BY report_datetime, offense_id NULLS LAST, {_REST_LAST}) AS position FROM (SELECT *, "
    f"CAST(date_trunc('month', report_datetime) AS DATE) AS report_month FROM ({REGULAR_ROWS_SQL}) "
    "WHERE report_datetime IS NOT NULL)"
)
MONTHLY_ROW_CAP_SQL = (
    f"SELECT * FROM (SELECT {_COLS}, report_month, row_number() OVER (PARTITION BY report_month "
    f"ORDER BY report_datetime, offense_id NULLS LAST, {_REST_LAST}) AS position FROM (SELECT *, "
    f"CAST(date_trunc('month', report_datetime) AS DATE) AS report_month FROM ({REGULAR_ROWS_SQL}) "
    "WHERE report_datetime IS NOT NULL)) WHERE position <= 50000"
)
STAGED_ROWS_SQL = (
    f"SELECT {_COLS}, CAST(date_trunc('month', report_datetime) AS DATE) AS report_month FROM ({REGULAR_ROWS_SQL})"
)
FACT_TABLE_SQL = f"SELECT {_FACT_COLS}, report_month FROM ({ALL_FACT_ROWS_SQL})"
CLUSTER_SORT_SQL = (
    f"SELECT {_COLS}, report_month, row_number() OVER (PARTITION BY report_month ORDER BY mcpp NULLS FIRST, "
    "offense_parent_group NULLS FIRST, "
    + ", ".join(f"{c} NULLS FIRST" for c in OFFENSE_COLUMNS if c not in ("mcpp", "offense_parent_group"))
    + f") AS position FROM ({STAGED_ROWS_SQL})"
)
