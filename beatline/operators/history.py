"""Every version of every offense with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.sql_common import REGULAR_ROWS_SQL
from beatline.schema import OFFENSE_COLUMNS
from beatline.sources.feed import GOOD_RECORDS_SQL, feed_records


def offense_history(pages: DataFrame, regular: DataFrame) -> DataFrame:
    """One row per version of an offense: its 17 columns, ``valid_from`` and ``valid_to``.

    Distinct lake rows are the versions an offense had before the feed spoke of
    it, so their start is unknown (NULL). After that, each feed record that
    differs from the one before it opens a version and closes the last. A first
    feed record equal to a lake row continues that row's version. Ids that are
    NULL or ``nan`` name no offense and are left out.

    Only records of one offense are put in order together, as many as there were
    fetches of it.
    """
    usable = F.col("offense_id").isNotNull() & (F.col("offense_id") != "nan")
    in_order = Window.partitionBy("offense_id").orderBy("fetched_at", "page_id", "record_index")
    version = F.struct(*OFFENSE_COLUMNS)
    changes = (
        feed_records(pages).where(usable)
        .select("offense_id", "fetched_at", "page_id", "record_index", version.alias("version"))
        .withColumn("before", F.lag("version").over(in_order))
        .where(~F.col("before").eqNullSafe(F.col("version")))
        .withColumn("valid_to", F.lead("fetched_at").over(in_order))
        .select("version", F.col("before").isNull().alias("first"), F.col("fetched_at").alias("valid_from"), "valid_to")
    )
    # an offense's lake rows and its first feed record meet once, where equal ones become one version
    never = F.lit(None).cast("timestamp_ntz")
    known = regular.where(usable).select(*OFFENSE_COLUMNS, F.lit(True).alias("stored"), never.alias("valid_from"), never.alias("valid_to"))
    first = changes.where("first").select("version.*", F.lit(False).alias("stored"), "valid_from", "valid_to")
    earliest = known.unionByName(first).repartition("offense_id")
    earliest = earliest.groupBy(*OFFENSE_COLUMNS).agg(
        F.max("stored").alias("stored"), F.max("valid_from").alias("fed"), F.max("valid_to").alias("until")
    )
    first_fed = F.max("fed").over(Window.partitionBy("offense_id"))
    started = earliest.select(
        *OFFENSE_COLUMNS,
        F.when(~F.col("stored"), F.col("fed")).alias("valid_from"),
        F.when(F.col("fed").isNotNull(), F.col("until")).otherwise(first_fed).alias("valid_to"),
    )
    return started.unionByName(changes.where("NOT first").select("version.*", "valid_from", "valid_to"))


# Reference SQL (DuckDB): each version ends at the earliest later feed record that differs from it. --

_COLS = ", ".join(OFFENSE_COLUMNS)
_ROW = f"row({_COLS})"

OFFENSE_HISTORY_SQL = (
    f"WITH f AS (SELECT {_COLS}, {_ROW} AS v, fetched_at, row_number() OVER (PARTITION BY offense_id "
    f"ORDER BY fetched_at, page_id, record_index) AS n FROM ({GOOD_RECORDS_SQL}) WHERE offense_id <> 'nan'), "
    f"l AS (SELECT DISTINCT {_COLS}, {_ROW} AS v FROM ({REGULAR_ROWS_SQL}) WHERE offense_id <> 'nan'), "
    f"o AS (SELECT {_COLS}, v, NULL::TIMESTAMP AS valid_from, 0 AS n FROM l UNION ALL "
    f"SELECT {_COLS}, v, fetched_at, n FROM f WHERE CASE WHEN n = 1 THEN NOT EXISTS (SELECT 1 FROM l "
    "WHERE l.offense_id = f.offense_id AND l.v IS NOT DISTINCT FROM f.v) ELSE NOT EXISTS (SELECT 1 FROM f p "
    "WHERE p.offense_id = f.offense_id AND p.n = f.n - 1 AND p.v IS NOT DISTINCT FROM f.v) END) "
    f"SELECT {', '.join('o.' + c for c in OFFENSE_COLUMNS)}, o.valid_from, "
    "(SELECT min_by(x.fetched_at, x.n) FROM f x WHERE x.offense_id = o.offense_id AND x.n > o.n "
    "AND x.v IS DISTINCT FROM o.v) AS valid_to FROM o"
)
