"""The live offense feed as a Spark data source.

One input partition per requested time range, so many months are fetched in
parallel by executors. Each request sends the range, an order on report time
and a row limit. A response holding as many rows as the limit may have been
cut short, so its range is split in halves and refetched until no part is
full; a range that cannot be split further raises instead of losing rows.

Executors run this module's code, so it depends only on the standard
library and PySpark; ``register`` ships it to the workers by value.

Requests go through a ``Feed``: ``HttpFeed`` asks the JSON API at a URL, and
anything else that answers range requests can take its place.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The 17 keys of a feed record, in feed order.
FEED_KEYS = [
    "report_number", "offense_id", "offense_start_datetime", "offense_end_datetime", "report_datetime",
    "group_a_b", "crime_against_category", "offense_parent_group", "offense", "offense_code",
    "precinct", "sector", "beat", "mcpp", "_100_block_address", "longitude", "latitude",
]
_TS = "%Y-%m-%dT%H:%M:%S.%f"
OUTPUT_SCHEMA = (
    "range_tag string, fetch_from string, fetch_to string, depth int, record_index int, "
    + ", ".join(f"{k} string" for k in FEED_KEYS)
)


def _fmt(t: dt.datetime) -> str:
    return t.strftime(_TS)[:-3]


def records_of(status: int, body: str) -> list[dict] | None:
    """The records of a good response; None for an error status or a body that is no JSON array."""
    try:
        records = json.loads(body) if status == 200 else None
    except ValueError:
        return None
    return records if isinstance(records, list) else None


class Feed:
    """Answers requests for the records of a time range. Tasks get a copy, so it must be picklable."""

    def respond(self, lo: dt.datetime, hi: dt.datetime, limit: int) -> tuple[int, str]:
        """Status and body of the answer: records from ``lo`` up to ``hi`` by report time, at most ``limit``."""
        raise NotImplementedError

    def fetch(self, lo: dt.datetime, hi: dt.datetime, limit: int) -> list[dict]:
        """The records; raises for a bad status or a body that is no JSON array, and Spark repeats the task."""
        status, body = self.respond(lo, hi, limit)
        records = records_of(status, body)
        if records is None:
            raise IOError(f"feed answered {status} for {_fmt(lo)}..{_fmt(hi)}: {body[:200]}")
        return records


class HttpFeed(Feed):
    def __init__(self, url: str, timeout: float = 60.0, token: str | None = None):
        self.url, self.timeout, self.token = url, timeout, token

    def respond(self, lo: dt.datetime, hi: dt.datetime, limit: int) -> tuple[int, str]:
        query = urllib.parse.urlencode(
            {
                "$where": f"report_datetime >= '{_fmt(lo)}' AND report_datetime < '{_fmt(hi)}'",
                "$order": "report_datetime",
                "$limit": str(limit),
            }
        )
        req = urllib.request.Request(f"{self.url}?{query}")
        if self.token:
            req.add_header("X-App-Token", self.token)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")


def fetch_range(feed: Feed, lo: dt.datetime, hi: dt.datetime, limit: int, depth: int = 0, most: int = 0):
    """Yield ``(lo, hi, depth, records)`` for non-full responses covering [lo, hi).

    A full range that cannot be divided is asked for again with twice the limit,
    up to ``most``, the largest limit that the feed grants; if it stays full, this raises.
    """
    records = feed.fetch(lo, hi, limit)
    whole = hi - lo <= dt.timedelta(milliseconds=1)
    while whole and limit <= len(records) and limit < most:
        limit = min(2 * limit, most)
        records = feed.fetch(lo, hi, limit)
    if len(records) < limit:
        yield lo, hi, depth, records
        return
    if whole:
        raise RuntimeError(f"{len(records)} records in one millisecond at {_fmt(lo)}; raise the row limit")
    mid = lo + (hi - lo) / 2
    mid = mid.replace(microsecond=mid.microsecond // 1000 * 1000)
    if mid <= lo:
        mid = lo + dt.timedelta(milliseconds=1)
    yield from fetch_range(feed, lo, mid, limit, depth + 1, most)
    yield from fetch_range(feed, mid, hi, limit, depth + 1, most)


class RangePartition(InputPartition):
    def __init__(self, tag: str, lo: str, hi: str):
        super().__init__((tag, lo, hi))
        self.tag, self.lo, self.hi = tag, lo, hi


def parse_ranges(text: str) -> list[tuple[str, str, str]]:
    """``tag|from|to`` entries separated by ``;``; bounds are ISO instants."""
    out = []
    for item in filter(None, (p.strip() for p in text.split(";"))):
        tag, lo, hi = item.split("|")
        out.append((tag, lo, hi))
    return out


class OffenseFeedReader(DataSourceReader):
    def __init__(self, options: dict, feed: Feed):
        self.options, self.feed = dict(options), feed

    def partitions(self):
        return [RangePartition(*r) for r in parse_ranges(self.options["ranges"])]

    def read(self, partition):
        limit = int(self.options.get("row_limit", "50000"))
        lo, hi = dt.datetime.fromisoformat(partition.lo), dt.datetime.fromisoformat(partition.hi)
        for a, b, depth, records in fetch_range(self.feed, lo, hi, limit):
            for i, rec in enumerate(records):
                values = [None if rec.get(k) is None else str(rec.get(k)) for k in FEED_KEYS]
                yield (partition.tag, _fmt(a), _fmt(b), depth, i, *values)


class OffenseFeedDataSource(DataSource):
    """``spark.read.format("offense_feed").option("url", ...).option("ranges", ...).load()``"""

    @classmethod
    def name(cls):
        return "offense_feed"

    def schema(self):
        return OUTPUT_SCHEMA

    def feed(self) -> Feed:
        return HttpFeed(self.options["url"], float(self.options.get("timeout", "60")), self.options.get("token"))

    def reader(self, schema):
        return OffenseFeedReader(self.options, self.feed())


def _ship() -> None:
    """Send this module's code to the workers by value."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register(spark, source: type[OffenseFeedDataSource] = OffenseFeedDataSource) -> None:
    """Register the source with the session."""
    _ship()
    spark.dataSource.register(source)


def month_ranges(months: list[dt.date]) -> str:
    """The ``ranges`` option for whole calendar months, tagged ``YYYY-MM``."""
    parts = []
    for m in months:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        parts.append(f"{m:%Y-%m}|{m.isoformat()}T00:00:00|{nxt.isoformat()}T00:00:00")
    return ";".join(parts)


def read_feed(spark, ranges: str, feed: Feed, row_limit: int = 50_000):
    """Fetch the given ranges in parallel; one row per record with its fetch range."""

    class GivenFeed(OffenseFeedDataSource):
        @classmethod
        def name(cls):
            return "given_offense_feed"

        def feed(self):
            return feed

    register(spark, GivenFeed)
    return spark.read.format("given_offense_feed").option("ranges", ranges).option("row_limit", str(row_limit)).load()


def refetch_ranges(ranges, feed: Feed, most: int = 0):
    """Fetch many ranges in parallel from a DataFrame of ``range_tag``,
    ``lo``, ``hi`` (zone-less timestamps) and ``row_limit``: each task fetches
    the ranges of its partition, so the list never passes through the driver.
    Single instants with more records than their limit are asked for with up to ``most``."""
    _ship()

    def run(batches):
        import pandas as pd

        columns = ["range_tag", "fetch_from", "fetch_to", "depth", "record_index", *FEED_KEYS]
        for frame in batches:
            for tag, lo, hi, limit in zip(frame["range_tag"], frame["lo"], frame["hi"], frame["row_limit"]):
                lo, hi = pd.Timestamp(lo).to_pydatetime(), pd.Timestamp(hi).to_pydatetime()
                for a, b, depth, records in fetch_range(feed, lo, hi, int(limit), most=most):
                    texts = [[None if rec.get(k) is None else str(rec.get(k)) for k in FEED_KEYS] for rec in records]
                    rows = [(str(tag), _fmt(a), _fmt(b), depth, i, *values) for i, values in enumerate(texts)]
                    yield pd.DataFrame(rows, columns=columns)

    rows = ranges.select(
        ranges["range_tag"].cast("string"), ranges["lo"].cast("timestamp_ntz"), ranges["hi"].cast("timestamp_ntz"),
        ranges["row_limit"].cast("int"),
    )
    return rows.mapInPandas(run, OUTPUT_SCHEMA)


# Requests for one range before a run gives up, and the seconds it waits after the first failure.
TRIES, PAUSE = 4, 2.0
PAGE_COLUMNS = (
    "requested_from string, requested_to string, row_limit int, fetched_at timestamp_ntz, http_status int, body string"
)


def land_range(feed: Feed, lo: dt.datetime, hi: dt.datetime, limit: int, pause: float = PAUSE):
    """Yield every response for [lo, hi) as a row of PAGE_COLUMNS, rejected and full ones too.

    A rejected request is repeated a few times. A full response may have been cut
    short, so both halves of its range follow, down to single seconds. A range
    that stays rejected or full raises.
    """
    for tried in range(TRIES):
        status, body = feed.respond(lo, hi, limit)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield lo.isoformat(timespec="seconds"), hi.isoformat(timespec="seconds"), limit, now, status, body
        records = records_of(status, body)
        if records is not None:
            break
        if tried < TRIES - 1:
            time.sleep(pause * 2**tried)
    else:
        raise IOError(f"the feed rejected {_fmt(lo)}..{_fmt(hi)} {TRIES} times, last with status {status}")
    if len(records) >= limit:
        seconds = int((hi - lo).total_seconds())
        if seconds <= 1:
            raise RuntimeError(f"{len(records)} records in the second from {_fmt(lo)}; raise the row limit")
        mid = lo + dt.timedelta(seconds=seconds // 2)
        yield from land_range(feed, lo, mid, limit, pause)
        yield from land_range(feed, mid, hi, limit, pause)


def land_months(spark, months: list[dt.date], row_limit: int, feed: Feed):
    """Fetch whole months in parallel, a month a task; one row per response."""
    _ship()

    def run(batches):
        import pandas as pd

        names = [column.split()[0] for column in PAGE_COLUMNS.split(", ")]
        for frame in batches:
            for lo, hi in zip(frame["lo"], frame["hi"]):
                for page in land_range(feed, dt.datetime.fromisoformat(lo), dt.datetime.fromisoformat(hi), row_limit):
                    yield pd.DataFrame([page], columns=names)

    ranges = [(lo, hi) for _, lo, hi in parse_ranges(month_ranges(months))]
    asked = spark.createDataFrame(ranges, "lo string, hi string").repartitionByRange(max(1, len(ranges)), "lo")
    return asked.mapInPandas(run, PAGE_COLUMNS)
