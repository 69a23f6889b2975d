"""Physical plans: no Python row or batch evaluation in the core plans, no
step that funnels the fact rows through one task, filters at the scan."""

import pytest

from duelens import jobs
from duelens.operators.acceptance import batch_files
from duelens.sources.tables import read_deliveries
from duelens.warehouse import discover_batches
from tests.conftest import data_dir

FACT_QUERIES = [
    "overdue_by_month_and_amount",
    "monthly_active",
    "debtor_summary",
    "payment_delay_distribution",
    "approx_monthly_loan_count",
    "overdue_as_of",
    "loan_reconciliation",
    "notification_candidates",
    "vintage_overdue_curve",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_python_and_no_single_task_step(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_scans_prune_columns(spark):
    df = jobs.risk_score(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "repayments" not in text and "credits" not in text


def test_batch_numbers_are_taken_from_names_once(spark):
    """A selection by batch number, moved below the count, would take the number from every record's name."""
    deliveries = read_deliveries(spark, data_dir("sf0.001"))
    for df in (batch_files(deliveries.repayments), discover_batches(deliveries)):
        plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        depth = [line.index("Relation") for line in plan if "Relation" in line]
        counts = [i for i, line in enumerate(plan) if "Aggregate [file_name" in line]
        assert len(counts) == len(depth) > 0
        for i in counts:  # a count's own input comes right below it, down to the table
            below = plan[i + 1 : next(j for j in range(i, len(plan)) if "Relation" in plan[j]) + 1]
            assert not any("regexp_extract" in line for line in below), below
