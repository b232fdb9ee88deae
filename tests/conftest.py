import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "tweets", "tweet_export_lines", "link_lines", "small_link_lines", "people_csv", "allstar_appearances",
    "team_seasons", "heart_training", "heart_testing", "affairs_survey", "temperature_readings",
    "events", "orders", "customer", "nation",
]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tidepool-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck(sql, data_dir):
    """Run DuckDB SQL over the tables of ``data_dir`` registered as views by name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def norm_rows(rows, places=9):
    return [tuple(_norm(v, places) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered=False, places=9):
    a, e = norm_rows(actual, places), norm_rows(expected, places)
    if ordered:
        assert a == e
    else:
        ca, ce = Counter(a), Counter(e)
        missing, extra = ce - ca, ca - ce
        assert not missing and not extra, (
            f"{len(a)} vs {len(e)} rows; missing {list(missing.items())[:5]}, "
            f"extra {list(extra.items())[:5]}"
        )
