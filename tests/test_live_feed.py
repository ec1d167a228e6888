"""The live feed reader against made-up feeds: full responses are split
until nothing is lost."""

import datetime as dt
import json
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from beatline.plans.refresh import live_feed_load
from beatline.sources.live_feed import TRIES, Feed, land_range, month_ranges, read_feed, records_of, refetch_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Records(Feed):
    """A made-up feed with a record for each of the given times, in order."""

    def __init__(self, times):
        texts = [t.isoformat(timespec="milliseconds") for t in times]
        self.records = sorted((text, str(i)) for i, text in enumerate(texts))

    def ids(self, month):
        return sorted(i for text, i in self.records if text.startswith(month))

    def respond(self, lo, hi, limit):
        lo, hi = (t.isoformat(timespec="milliseconds") for t in (lo, hi))
        found = [{"offense_id": i, "report_datetime": text} for text, i in self.records if lo <= text < hi]
        return 200, json.dumps(found[:limit])


def _times():
    base = dt.datetime(2026, 3, 1)
    times = [base + dt.timedelta(hours=3 * i, milliseconds=i % 7) for i in range(240)]
    times += [dt.datetime(2026, 3, 15, 12, 0, 0)] * 9  # a burst in one millisecond, below the limit
    times += [dt.datetime(2026, 2, 28, 23, 59, 59, 999000), dt.datetime(2026, 4, 1)]  # outside March
    return times


def test_month_scan_splits_and_loses_nothing(spark):
    feed = _Records(_times())
    got = read_feed(spark, month_ranges([dt.date(2026, 3, 1)]), feed, 16)
    assert sorted(r.offense_id for r in got.collect()) == feed.ids("2026-03")
    assert got.agg(F.max("depth")).first()[0] >= 3


def test_refetch_ranges_distributed(spark):
    feed = _Records(_times())
    ranges = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 16), 10), ("b", dt.datetime(2026, 3, 16), dt.datetime(2026, 4, 1), 50)],
        "range_tag string, lo timestamp_ntz, hi timestamp_ntz, row_limit int",
    ).repartition(2)
    got = refetch_ranges(ranges, feed).collect()
    assert sorted(r.offense_id for r in got) == feed.ids("2026-03")
    assert {r.range_tag for r in got} == {"a", "b"}


def test_unsplittable_burst_raises(spark):
    feed = _Records([dt.datetime(2026, 3, 5, 1, 2, 3)] * 12)
    with pytest.raises(Exception, match="one millisecond"):
        read_feed(spark, month_ranges([dt.date(2026, 3, 1)]), feed, 10).collect()


def test_refetch_raises_the_limit_for_a_full_instant(spark):
    feed = _Records([dt.datetime(2026, 3, 5, 1, 2, 3)] * 12 + [dt.datetime(2026, 3, 5, 1, 2, 4)] * 3)
    ranges = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 6), 5)], "range_tag string, lo timestamp_ntz, hi timestamp_ntz, row_limit int"
    )
    assert sorted(r.offense_id for r in refetch_ranges(ranges, feed, 50).collect()) == feed.ids("2026-03")
    with pytest.raises(Exception, match="one millisecond"):
        refetch_ranges(ranges, feed, 12).collect()  # the feed grants no more, so the answer may be cut short


def test_each_landed_response_has_its_own_file(spark, tmp_path):
    feed = _Records([dt.datetime(2026, 3, 5, 1, 2, i) for i in range(40)])
    rows = live_feed_load(
        spark, f"{tmp_path}/landing", f"{tmp_path}/lake", f"{tmp_path}/ledger", dt.date(2026, 4, 2), dt.date(2026, 3, 1),
        dt.datetime(2026, 4, 2), 16, feed,
    )
    assert sorted(r.offense_id for r in rows.collect()) == feed.ids("2026-03")
    files = [pq.ParquetFile(f).metadata.num_rows for f in tmp_path.glob("landing/*/*.parquet")]
    assert len(files) > 3 and max(files) == 1


class _Moody(Feed):
    """A made-up feed that rejects some requests; it holds a record for each of 40 seconds."""

    def __init__(self, answers):
        self.answers = iter(answers)

    def respond(self, lo, hi, limit):
        start = dt.datetime(2026, 3, 1)
        held = [i for i in range(40) if lo <= start + dt.timedelta(seconds=i) < hi]
        return next(self.answers, None) or (200, json.dumps([{"offense_id": str(i)} for i in held[:limit]]))


def test_landing_keeps_every_response_and_trusts_no_full_one():
    feed = _Moody([(503, "busy"), (200, '{"error": "late"}'), None, (429, "")])
    span = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    pages = list(land_range(feed, *span, 16, pause=0))
    assert [p[4] for p in pages[:4]] == [503, 200, 200, 429]
    sizes = [len(records) for p in pages if (records := records_of(p[4], p[5])) is not None]
    trusted = {r["offense_id"] for p in pages if len(records := records_of(p[4], p[5]) or []) < 16 for r in records}
    assert max(sizes) == 16 and trusted == {str(i) for i in range(40)}
    with pytest.raises(IOError, match="rejected"):
        list(land_range(_Moody([(500, "")] * TRIES), *span, 16, pause=0))
