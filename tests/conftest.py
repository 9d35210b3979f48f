import os
import sys
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = [
    "placements",
    "delivery",
    "landed_files",
    "profile_pages",
    "report_pages",
    "file_pages",
    "report_requests",
    "publisher_invoices",
    "plan_exports",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("adrecon-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf1():
    """The largest sample tables, with enough labels to learn from."""
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd():
    """The small tables with NULLs, repeated rows and repeated keys, kept
    beside the scale-factor folders."""
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale-factor folders")
    return path


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, name + ".parquet")
        if os.path.exists(path):
            con.execute("CREATE VIEW {0} AS SELECT * FROM read_parquet('{1}')".format(name, path))
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, float):
        return ("f", float("%.9g" % v))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if v is None:
        return ("z", None)
    return ("s", str(v))


def bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, tables_dir: str):
    got = bag(tuple(r) for r in df.collect())
    want = bag(duck(tables_dir).execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, "missing {0} extra {1}; e.g. missing {2} extra {3}".format(
        sum(missing.values()),
        sum(extra.values()),
        list(missing)[:2],
        list(extra)[:2],
    )
