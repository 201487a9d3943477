import collections
import datetime as dt

import duckdb

FEEDS = ["user_behavior", "access_log", "ad_clicks", "login_log", "order_log", "receipt_log",
         "channel_events"]

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    """Naive UTC datetime of epoch seconds, as Spark returns timestamps in a UTC process."""
    return dt.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def same_rows(actual, expected):
    a, b = collections.Counter(actual), collections.Counter(expected)
    extra = list((a - b).elements())[:5]
    missing = list((b - a).elements())[:5]
    return a == b, extra, missing


def differs_from_sql(df, tables_dir: str, sql: str, out_dir: str):
    """Write ``df`` to Parquet and compare it with ``sql`` inside DuckDB as multisets.
    Returns (spark_rows, sql_rows, rows only in Spark, rows only in SQL)."""
    path = f"{out_dir}/spark_result"
    df.write.mode("overwrite").parquet(path)
    con = duck(tables_dir)
    con.execute("SET TimeZone = 'UTC'")
    cols = ", ".join(f'"{c}"' for c in df.columns)
    con.execute(f"CREATE VIEW spark_out AS SELECT {cols} FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW expected AS {sql}")
    n_spark = con.execute("SELECT count(*) FROM spark_out").fetchone()[0]
    n_sql = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    only_spark = con.execute(
        "SELECT * FROM (SELECT * FROM spark_out EXCEPT ALL SELECT * FROM expected) LIMIT 5").fetchall()
    only_sql = con.execute(
        "SELECT * FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM spark_out) LIMIT 5").fetchall()
    return n_spark, n_sql, only_spark, only_sql
