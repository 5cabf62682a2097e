"""Plan shape: no Python evaluation, top-k without a full sort, pruned scans."""

from incidentflow import jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = ["top_countries", "casualties_by_region", "search_hit_counts", "summary_term_frequency",
            "json_decode", "late_records", "reject_rows", "conform_schema", "tokenize_stopwords",
            "document_token_counts", "eventid_versions", "exploration_report"]


def test_no_python_in_plans(spark, data_root):
    for name in JVM_ONLY:
        plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_top_k_is_take_ordered(spark, data_root):
    df = jobs.top_countries(spark, f"{data_root}/sf0.001")
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.top_countries(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<country_txt:string>" in plan


BATCH_JOBS = sorted(n for n in dir(jobs) if not n.startswith(("_", "stream_")) and callable(getattr(jobs, n))
                    and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def test_no_cross_or_nested_loop_joins(spark, data_root):
    for name in BATCH_JOBS:
        plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name

