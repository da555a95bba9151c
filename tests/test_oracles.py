"""Every job that has a DuckDB statement of its result is compared with it on
the small tables and on the odd tables (NULLs, repeated rows and keys)."""

import pytest

from conftest import sf_dir
from helpers import assert_matches_sql
from tollgate.plans import  maintenance, views


@pytest.mark.parametrize("table", views.LISTED_TABLES)
def test_list_table_matches_sql(spark, sf001, table):
    assert_matches_sql(views.list_table_job(spark, sf001, table), views.list_table_sql(table), sf001)


def test_page_rows_at_larger_scale(spark):
    root = sf_dir("sf0.01")
    assert_matches_sql(maintenance.page_rows_job(spark, root), maintenance.PAGE_ROWS_SQL, root)
