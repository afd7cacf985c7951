"""Physical-plan properties that matter at scale, checked on every job."""

from __future__ import annotations

import pytest

from retailflow.plans import dashboards, feedback, messages, quality, sales

PYTHON_FREE = [sales.sales_summary, sales.top_products, sales.approx_sale_amount_quantiles,
               sales.country_month_revenue, sales.buyer_repeat_rate, sales.sales_duplicate_lines,
               feedback.campaign_sentiment, feedback.stored_comment_scores, feedback.stored_comment_translations,
               dashboards.product_sales_vs_sentiment, dashboards.campaign_sales_lift,
               quality.daily_quality_counts, quality.sales_suite, messages.detector_accuracy]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PYTHON_FREE, ids=lambda j: j.__name__)
def test_jobs_stay_in_the_jvm(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(dashboards.product_sales_vs_sentiment(spark, f"{data_dir}/sf0.001"))
    sales_scan = [line for line in plan.split("\n") if "raw_sales" in line]
    assert sales_scan and all("unit_price" not in line and "sale_date" not in line for line in sales_scan)
    assert "PushedFilters: [IsNotNull(product)]" in plan


def test_aggregations_combine_before_the_shuffle(spark, data_dir):
    plan = plan_of(feedback.campaign_sentiment(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan or "partial_avg" in plan
