import datetime as dt
import decimal
import math

import duckdb


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in ["offense_lake", "feed_pages", "load_ledger"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
