"""Physical plans: no Python UDFs, no cartesian products, and only the tables that a job needs."""

import re
from cartwise.plans import features as Fe
from cartwise.plans import reports as R
from cartwise.sources.tables import open_shop
from tests.oracle import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidate_plan(spark):
    shop = open_shop(spark, data_dir("sf0.01"))
    text = plan(Fe.candidate_features(shop))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_order_report_scans_orders_once(spark):
    df = R.orders_by_hour(open_shop(spark, data_dir("sf0.01")).orders)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert re.findall(r"Location: .*?/(\w+)\.parquet", plan) == ["shop_orders"]
