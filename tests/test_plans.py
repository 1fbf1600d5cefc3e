"""Physical plans: the dispatch path stays in the JVM, joins are equi-joins, scans are pruned."""

from sirenflow.plans import dispatch, incidents, roads

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "EvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dispatch_plan_has_no_python_or_nested_loops(spark, sf001):
    plan = _plan(dispatch.dispatch_backfill(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_router_down_plan_has_no_python(spark, sf001):
    plan = _plan(dispatch.dispatch_router_down(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scans_read_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(roads.drivable_ways(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "version" not in scan.split("ReadSchema:")[1]
    plan = _plan(dispatch.radius_join(spark, sf001))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "hospital_registry" in line:
            assert "status" not in line.split("ReadSchema:")[1]


def test_each_message_is_parsed_once(spark, sf001):
    for job in (incidents.silver_incidents, incidents.silver_dedupe):
        assert job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
