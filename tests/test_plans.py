"""Plan checks: no Cartesian products or row-at-a-time Python, partition filters reach the scan."""

import contextlib
import io

import pytest

from lifelens import jobs

NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__]
WRITING = {"vip_care_report", "product_page_leads", "survey_customer_report", "allocate_leads", "preapproval_lead_list", "lead_list_export", "hit_log_ingest", "snapshot_month_rewrite", "trxn_history_merge"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(NAMES) - WRITING))
def test_plan_has_no_product_or_row_udf(spark, tiny_dir, name):
    text = plan_text(getattr(jobs, name)(spark, tiny_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_snapshot_filter_is_pushed_to_the_scan(spark, tiny_dir):
    text = plan_text(jobs.annualized_premium(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(image_date), EqualTo(image_date,2024-12-31)" in text
