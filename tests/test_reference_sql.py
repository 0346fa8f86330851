"""Every job with reference SQL agrees with DuckDB running that SQL on the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.network import RAIL_TYPES
from farebox.plans import behaviour, behaviour_sql, transit, transit_sql
from frames import compare, data_dir, duck

SQL = {**transit_sql.all_sql(), **behaviour_sql.all_sql()}
# Jobs that need a prepared input folder or stream; their checks live with the job runners.
PREPARED = {"onoff_ingest", "hourly_boardings_stream"}


def _job(name):
    return getattr(transit, name, None) or getattr(behaviour, name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(set(SQL) - PREPARED))
def test_job_matches_reference_sql(spark, sf001, con, name):
    if name == "select_routes_with_rail":
        kept = transit.select_routes_with_rail(spark, sf001, ())
        rail = (kept.where(F.col("transport_type").isin(list(RAIL_TYPES)))
                .select("trip_id").orderBy("trip_id").limit(2))
        df = transit.select_routes_with_rail(spark, sf001, rail)
    else:
        df = _job(name)(spark, sf001)
    assert compare(df, con, SQL[name]) == []


@pytest.fixture(scope="module")
def odd_dir():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


# The odd-row tables hold nulls in nullable columns, repeated rows and repeated keys.
@pytest.mark.parametrize("name", sorted(set(SQL) - PREPARED - {"select_routes_with_rail"}))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    assert compare(_job(name)(spark, odd_dir), odd_con, SQL[name]) == []
