"""Physical plans: no Python in the hot path, one parse per input, pruned scans."""

import edgetally.queries as q
from tests.conftest import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_core_reports_run_without_python(spark):
    folder = data_folder("sf0.001")
    for name in ("parsed_requests", "merged_history", "usage_totals", "daily_usage", "failure_counts",
                 "rejected_lines", "script_references", "unknown_asset_paths"):
        text = plan(getattr(q, name)(spark, folder))
        assert not any(node in text for node in PYTHON_NODES), name


def test_parse_happens_once_per_line(spark):
    from edgetally.operators import requests as rq
    from edgetally.plans.inputs import JobInputs

    annotated = JobInputs(spark, data_folder("sf0.001")).annotated()
    frames = {
        "parsed": rq.parsed_requests(annotated),
        "rejected": rq.rejected_lines(annotated),
        "per_file": rq.log_file_statistics(annotated),
    }
    for name, df in frames.items():
        text = optimized(df)
        assert text.count("try_to_timestamp") == 1, name
        assert text.count("split(") == 1, name


def test_parse_stays_in_one_codegen_stage(spark):
    text = plan(q.parsed_requests(spark, data_folder("sf0.001")))
    assert "*(1) " in text and "*(2) " not in text
    assert "Exchange" not in text and "Python" not in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(q.history_load(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(status_code)]" in text
    inventory = plan(q.asset_inventory_scan(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<asset_key:string>" in inventory


def test_no_report_uses_a_cross_join(spark):
    folder = data_folder("sf0.001")
    for name in ("daily_usage_dense", "usage_report_maps", "stale_assets", "unused_since_deploy",
                 "run_statistics", "usage_totals", "inventory_scope_mismatch", "referenced_script_usage"):
        text = plan(getattr(q, name)(spark, folder))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, name


def test_counts_aggregate_before_meeting_the_inventory(spark):
    for name in ("usage_totals", "daily_usage", "asset_first_last_served", "not_modified_share", "stale_assets", "unused_since_deploy"):
        text = plan(getattr(q, name)(spark, data_folder("sf0.001")))
        assert "partial_" in text[text.index("Join"):], name
