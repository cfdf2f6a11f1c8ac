import datetime
import decimal
import math

import duckdb

TABLES = ["title_requests", "title_lists", "search_responses", "rating_responses", "movies", "genres"]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), sorted((tuple(normalise(v) for v in r) for r in rel.fetchall()), key=_key)
