"""Each query with reference SQL equals that SQL run by DuckDB on the same tables."""

import glob
import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from ledgerloom.plans import jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "ledgerloom", "operators", "sql")
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    got = rows_of_spark(getattr(jobs, name)(spark, d))
    want = rows_of_duck(duck(d), open(os.path.join(SQL_DIR, f"{name}.sql")).read())
    assert got == want, diff(got, want)
