"""Physical plans of the read-only jobs: no Python evaluation, no cartesian or
nested-loop joins, and filters and column pruning that reach the scans."""

import pytest

from conftest import data_dir
from gridframe.plans import deliveries, demand, supply


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unknown_files_filter_reaches_the_scan(spark):
    plan = plan_text(deliveries.unknown_files(spark, str(data_dir() / "sf0.001")))
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "In(file_name" in pushed


def test_typed_reads_prune_columns(spark):
    plan = plan_text(supply.cf_profile_stats(spark, str(data_dir() / "sf0.001")))
    assert "ReadSchema: struct<package_id:bigint,tech:double,region:bigint,step:double,hour:double,CapFactorVRE:double>" in plan
    plan = plan_text(demand.coverage_gaps(spark, str(data_dir() / "sf0.001")))
    assert "ReadSchema: struct<package_id:bigint,hour:bigint>" in plan


@pytest.mark.parametrize("job", [
    deliveries.check_cells, deliveries.validation_report, deliveries.quarantine_bad_rows, deliveries.describe_table,
    deliveries.upsert_restated_deliveries, deliveries.restatement_diff, deliveries.index_set_gaps,
], ids=lambda j: j.__name__)
def test_data_lines_are_scanned_once(spark, job):
    plan = plan_text(job(spark, str(data_dir() / "sf0.001")))
    assert plan.count("GreaterThan(line_no,1)") == 1
