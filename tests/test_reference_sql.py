"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from roadpulse.plans import alerting, dimension, operators, places, routes, trajectory
from tests.conftest import assert_same_rows

PLANS = Path(trajectory.__file__).resolve().parent
SQL = sorted(PLANS.glob("*.sql"))
MODULES = (trajectory, alerting, dimension, routes, operators, places)
TABLES = ("vehicle_location", "vehicle_info", "vehicle_description", "description_updates", "topic_records",
          "alert_changelog", "route_files", "geofences", "vehicle_routes")


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise LookupError(name)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL, ids=[p.stem for p in SQL])
def test_job_matches_reference_sql(spark, data_root, folder, sql_file):
    tables = f"{data_root}/{folder}"
    actual = job(sql_file.stem)(spark, tables).toPandas()
    expected = duck(tables, sql_file.read_text())
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual, expected[list(actual.columns)], list(actual.columns))
