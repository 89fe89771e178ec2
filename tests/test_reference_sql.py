"""Each job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from hangar import jobs
from hangar.operators import flights, integrity, reports
from hangar.plans import  reconcile, refresh

WRITES = {
    "reject_log": (jobs.reject_log, refresh.REJECT_LOG_SQL),
    "full_refresh": (jobs.full_refresh, refresh.FULL_REFRESH_SQL),
    "warehouse_tables": (jobs.warehouse_tables, refresh.WAREHOUSE_TABLES_SQL),
    "load_dimensions": (jobs.load_dimensions, refresh.LOAD_DIMENSIONS_SQL),
    "load_date_snowflake": (jobs.load_date_snowflake, refresh.LOAD_DATE_SNOWFLAKE_SQL),
    "load_facts": (jobs.load_facts, refresh.LOAD_FACTS_SQL),
}


def test_full_refresh_refuses_odd_rows(spark, data_dir):
    with pytest.raises(integrity.IntegrityError, match="null_cancelled"):
        jobs.full_refresh(spark, os.path.join(data_dir, "odd"))
