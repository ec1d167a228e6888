"""A look at the next release: the corrected fact table in the dev target, compared with prod."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.operators.quality import short_digest
from beatline.operators.transforms import FACT_TABLE_SQL, in_months
from beatline.plans import refresh as R
from beatline.plans import tables as TB
from beatline.plans.refresh import CORRECTED_REFRESH_SQL
from beatline.schema import LABEL

CHANGES_TABLE = "release_changes"
GROUP = ["report_month", "area", LABEL]


def _month_test(months: list[dt.date | None]) -> str:
    """SQL for a month that is not among ``months``; None stands for rows without a month."""
    dated = ", ".join(f"DATE '{m}'" for m in months if m is not None)
    others = f"report_month NOT IN ({dated})" if dated else "report_month IS NOT NULL"
    return others if None in months else f"(report_month IS NULL OR {others})"


def changed_groups(prod: DataFrame, dev: DataFrame) -> DataFrame:
    """Per month, area and label, how the rows of two fact tables differ; equal groups give no row.

    Rows are matched on all columns, as often as they occur, by counting both
    tables together, so that neither is sorted or joined. Besides its group, a row is moved
    as a digest, which is a fraction of its size.
    """
    version = short_digest([f for f in TB.FACT_SCHEMA.fields if f.name not in GROUP]).alias("version")
    columns = [*GROUP, "version"]
    sides = [df.select(*GROUP, version, F.lit(p).alias("p"), F.lit(d).alias("d")) for df, p, d in ((prod, 1, 0), (dev, 0, 1))]
    rows = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("p").alias("p"), F.sum("d").alias("d"))
    groups = rows.groupBy(*GROUP).agg(
        F.sum("p").alias("prod_count"),
        F.sum("d").alias("dev_count"),
        F.sum(F.greatest(F.col("p") - F.col("d"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("d") - F.col("p"), F.lit(0))).alias("added"),
    )
    return groups.where("removed + added > 0")


def release_preview(
    pages: DataFrame, warehouse: TB.Warehouse, lake_root: str, ledger_root: str, as_of, start_month, loaded_at,
    promote: bool = False,
) -> DataFrame:
    """Build the fact table that ``corrected_refresh`` would publish in the dev target and compare it with prod's.

    Lake, ledger and prod stay as they are; only the changed months are stored beside the staged
    table, and dev's view reads both. With ``promote``, the rows that were compared are then
    written to the lake and published in prod. Returns the groups that differ; see ``changed_groups``.
    """
    spark = pages.sparkSession
    staged, prod = warehouse.source(TB.STAGED_TABLE), warehouse.model(TB.FACT_TABLE, "prod")
    if not R.is_current(spark, warehouse, lake_root, "prod"):
        R.publish(spark, warehouse, lake_root, "prod")
    found = R.corrections(pages, warehouse, lake_root, ledger_root, as_of, start_month)
    source = staged
    if found:
        changes = warehouse.source(CHANGES_TABLE)
        TB.rebuild_sorted_table(found.rows, changes, warehouse.path("release"), TB.STAGED_CLUSTER_KEYS)
        columns = ", ".join(TB.LAKE_SCHEMA.names)
        source = (
            f"(SELECT {columns} FROM {staged} WHERE {_month_test(found.changed)} UNION ALL SELECT {columns} FROM {changes})"
        )
    view, name = warehouse.model(TB.STAGING_VIEW, "dev"), warehouse.model(TB.FACT_TABLE, "dev")
    TB.publish_staging_view(spark, source, view)
    TB.fact_table(spark, view, name, warehouse.path("fact_dev"), built_from="preview")
    months = found.changed if found else []
    before, after = (TB.stored_rows(spark, n, TB.FACT_SCHEMA).where(in_months("report_month", months)) for n in (prod, name))
    result = changed_groups(before, after).checkpoint(eager=True)
    if promote and found:
        R.apply_corrections(found, warehouse, lake_root, ledger_root, loaded_at)
    return result


RELEASE_PREVIEW_SQL = (
    f"WITH p AS ({FACT_TABLE_SQL}), d AS ({CORRECTED_REFRESH_SQL}), "
    "r AS (SELECT * EXCLUDE (x, y), sum(x) AS x, sum(y) AS y FROM (SELECT *, 1 AS x, 0 AS y FROM p "
    "UNION ALL SELECT *, 0 AS x, 1 AS y FROM d) GROUP BY ALL) "
    "SELECT report_month, area, violent_or_property_category, CAST(sum(x) AS BIGINT) AS prod_count, "
    "CAST(sum(y) AS BIGINT) AS dev_count, CAST(sum(greatest(x - y, 0)) AS BIGINT) AS removed, "
    "CAST(sum(greatest(y - x, 0)) AS BIGINT) AS added FROM r GROUP BY 1, 2, 3 HAVING sum(abs(x - y)) > 0"
)
