import glob
import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from scrubdeck.session import local_session
    session = local_session(cores=4, shuffle_partitions=4, app_name="scrubdeck-tests")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scrubdeck-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_equal(spark_rows, sql_rows, tol=1e-7):
    """Compare two row multisets, floats within a tolerance."""
    import math

    def key(r):
        return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in r)

    a = sorted((tuple(r) for r in spark_rows), key=key)
    b = sorted((tuple(r) for r in sql_rows), key=key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for p, q in zip(x, y):
            if p is None or q is None:
                if not (p is None and q is None):
                    return False
            elif isinstance(p, float) or isinstance(q, float):
                if not math.isclose(float(p), float(q), rel_tol=tol, abs_tol=tol):
                    return False
            elif p != q:
                return False
    return True
