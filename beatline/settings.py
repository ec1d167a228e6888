"""Run parameters and the shared work folder.

Every transform takes its parameters as arguments; the helpers here only
supply defaults for the job entry points. ``as_of`` is the run date: the
month it falls in is the open month and is never loaded or reported.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The run date the jobs use unless the session sets ``spark.beatline.asOf``.
DEFAULT_AS_OF = dt.date(2026, 10, 15)
# First month of history the loader keeps.
DEFAULT_START_MONTH = dt.date(2022, 1, 1)
# Row limit sent with each feed request.
DEFAULT_ROW_LIMIT = 50_000
# Load time recorded by jobs that commit ledger rows, unless ``spark.beatline.loadedAt`` is set.
DEFAULT_LOADED_AT = dt.datetime(2026, 10, 15, 10, 0, 0)
# The city's bounding box: latitude and longitude ranges, inclusive.
DEFAULT_BBOX = (45.3, 45.7, -121.9, -121.4)


def to_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text (``YYYY-MM`` or ``YYYY-MM-DD``)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    parts = text.split("-")
    if len(parts) == 2:
        return dt.date(int(parts[0]), int(parts[1]), 1)
    return dt.date.fromisoformat(text[:10])


def as_of(spark: SparkSession) -> dt.date:
    """Run date: ``spark.beatline.asOf`` when set, else the configured default."""
    value = spark.conf.get("spark.beatline.asOf", None)
    return to_date(value) if value else DEFAULT_AS_OF


def loaded_at(spark: SparkSession) -> dt.datetime:
    value = spark.conf.get("spark.beatline.loadedAt", None)
    return dt.datetime.fromisoformat(value) if value else DEFAULT_LOADED_AT


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster that setting must be present. Only a local session without
    it gets a private folder, which is then also used as checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="beatline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the shared root."""
    return f"{work_root(spark)}/beatline/{job}-{uuid.uuid4().hex[:12]}"


# Input bytes per task when a plan sets its own partition count.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# The same where whole offense rows are sorted: stored in order, they take some thirty times as much memory as disk.
SORTED_PARTITION_BYTES = 32 * 1024 * 1024
UNKNOWN_SIZE = 1 << 60


def _stat(plan) -> int:
    size = plan.stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def partitions_for(df, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partition count for a shuffle the plan sizes itself (range
    partitioning cannot be coalesced or split by adaptive execution).

    The bytes the plan reads - the summed size estimates of its leaf
    relations, file sizes for scans - divided by ``target_bytes``, never
    below ``spark.sql.shuffle.partitions``. Root estimates are not used:
    operators such as ``explode`` make them unbounded. Catalog tables need
    size statistics (``analyze_size``) to count.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [_stat(leaves.apply(i)) for i in range(leaves.size())]
    except (AttributeError, ValueError, TypeError):
        return floor
    # a leaf without statistics reports an effectively infinite size; skip it
    size = sum(x for x in sizes if x < UNKNOWN_SIZE)
    return max(floor, -(-size // target_bytes))


@contextmanager
def file_by_file(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside read each stored file in a task of its own, so rows stored in order stay in order."""
    limit = {f"spark.sql.files.{name}": str(SORTED_PARTITION_BYTES) for name in ("maxPartitionBytes", "openCostInBytes")}
    before = {name: spark.conf.get(name, None) for name in limit}
    try:
        for name, value in limit.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def analyze_size(spark, name: str) -> None:
    """Record a table's size from its file listing (no data is scanned), so
    the optimizer and ``partitions_for`` know how big it is."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
