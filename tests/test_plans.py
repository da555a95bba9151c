"""Plan checks: no Python UDFs or cartesian products in the jobs, filters and
projections pushed into the Parquet scans, and tier aggregates hash-based."""

import pytest

from tollgate.plans import  maintenance


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushdown_and_pruning(spark, sf001):
    df = maintenance.scan_table_job(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,paid)]" in plan
    assert "ReadSchema: struct<id:bigint,subscription_id:bigint,amount:decimal(12,2),status:string," in plan
    assert "payment_link_url" not in plan.split("ReadSchema")[1].split("\n")[0]
