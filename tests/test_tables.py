"""Generic table operations."""

import datetime as dt
from memberflow.plans import billing
from tests.helpers import write_tables


def test_thirty_day_steps_repeat_and_skip_months(spark, workdir):
    write_tables(spark, workdir, {"payments": []})
    months = [r.month_name for r in billing.revenue_trend(spark, workdir, as_of="2025-03-31", step="30d").collect()]
    assert sorted(months) == sorted(["November", "December", "December", "January", "March", "March"])


def test_a_table_that_grew_is_counted_again(spark, workdir):
    from memberflow.operators.sizing import is_small

    for rows, small in ((3, True), (9, False)):
        spark.range(rows).coalesce(1).write.mode("append").parquet(f"{workdir}/t")
        assert is_small(spark.read.parquet(f"{workdir}/t"), max_rows=5) is small
