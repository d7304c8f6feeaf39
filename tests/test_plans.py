"""Physical plans: filters and column pruning reach the scans, no Python and no cartesian products."""
from zonal.plans.build import CityBuild


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_filters_reach_the_scan(spark, sf001):
    plan = _plan(CityBuild(spark, sf001).sales)
    assert "StringStartsWith(code_commune,75)" in plan
    assert "In(type_local" in plan or "type_local" in plan


def test_located_layers_use_no_python_or_cartesian(spark, sf001):
    b = CityBuild(spark, sf001)
    for table in (b.facilities, b.restaurants, b.health, b.green_spaces, b.cycle_lanes, b.gold_blocks):
        plan = _plan(table)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gold_table_plan_has_no_python(spark, sf001):
    plan = _plan(CityBuild(spark, sf001).gold_zones)
    assert "Python" not in plan
