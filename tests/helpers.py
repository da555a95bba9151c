from tollgate.compare import diff, duck_rows, spark_rows

from conftest import duck_for


def assert_matches_sql(df, sql: str, root: str):
    con = duck_for(root)
    ecols, erows = duck_rows(con, sql)
    acols, arows = spark_rows(df)
    problem = diff(ecols, erows, acols, arows)
    assert problem is None, problem
