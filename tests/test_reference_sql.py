"""Every job that SQL can state exactly is compared with its DuckDB SQL."""

from __future__ import annotations

import pytest

from retailflow.plans import customers, dashboards, feedback, quality, sales

from .helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "verified_buyer_feedback": (customers.verified_buyer_feedback, customers.VERIFIED_BUYER_FEEDBACK_SQL),
    "repeat_complainers": (customers.repeat_complainers, customers.REPEAT_COMPLAINERS_SQL),
    "products_bought_together": (customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "complaint_words": (customers.complaint_words, customers.COMPLAINT_WORDS_SQL),
    "sales_summary": (sales.sales_summary, sales.SALES_SUMMARY_SQL),
    "country_month_revenue": (sales.country_month_revenue, sales.COUNTRY_MONTH_REVENUE_SQL),
    "buyer_repeat_rate": (sales.buyer_repeat_rate, sales.BUYER_REPEAT_RATE_SQL),
    "campaign_sentiment_trend": (feedback.campaign_sentiment_trend, feedback.CAMPAIGN_SENTIMENT_TREND_SQL),
    "top_products": (sales.top_products, sales.TOP_PRODUCTS_SQL),
    "sales_duplicate_lines": (sales.sales_duplicate_lines, sales.SALES_DUPLICATE_LINES_SQL),
    "sale_dates": (sales.sale_dates, sales.SALE_DATES_SQL),
    "money_values": (sales.money_values, sales.MONEY_VALUES_SQL),
    "positive_quantity_lines": (sales.positive_quantity_lines, sales.POSITIVE_QUANTITY_LINES_SQL),
    "conformed_sales_lines": (sales.conformed_sales_lines, sales.CONFORMED_SALES_LINES_SQL),
    "sales_row_count": (sales.sales_row_count, sales.SALES_ROW_COUNT_SQL),
    "daily_quality_counts": (quality.daily_quality_counts, quality.DAILY_QUALITY_COUNTS_SQL),
    "sales_suite": (quality.sales_suite, quality.SALES_SUITE_SQL),
    "feedback_suite": (quality.feedback_suite, quality.FEEDBACK_SUITE_SQL),
    "check_campaign_mapping": (quality.check_campaign_mapping, quality.CHECK_CAMPAIGN_MAPPING_SQL),
    "campaign_sentiment": (feedback.campaign_sentiment, feedback.CAMPAIGN_SENTIMENT_SQL),
    "sentiment_labels": (feedback.sentiment_labels, feedback.SENTIMENT_LABELS_SQL),
    "label_consistency_check": (feedback.label_consistency_check, feedback.LABEL_CONSISTENCY_SQL),
    "language_mix": (feedback.language_mix, feedback.LANGUAGE_MIX_SQL),
    "feedback_duplicates": (feedback.feedback_duplicates, feedback.FEEDBACK_DUPLICATES_SQL),
    "unmapped_campaigns": (feedback.unmapped_campaigns, feedback.UNMAPPED_CAMPAIGNS_SQL),
    "normalized_comments": (feedback.normalized_comments, feedback.NORMALIZED_COMMENTS_SQL),
    "resolved_langs": (feedback.resolved_langs, feedback.RESOLVED_LANGS_SQL),
    "stored_comment_translations": (feedback.stored_comment_translations,
                                    feedback.STORED_COMMENT_TRANSLATIONS_SQL),
    "product_sales_vs_sentiment": (dashboards.product_sales_vs_sentiment,
                                   dashboards.PRODUCT_SALES_VS_SENTIMENT_SQL),
    "buyer_feedback_overview": (dashboards.buyer_feedback_overview, dashboards.BUYER_FEEDBACK_OVERVIEW_SQL),
    "campaign_sales_lift": (dashboards.campaign_sales_lift, dashboards.CAMPAIGN_SALES_LIFT_SQL),
    "unmatched_mapping_products": (dashboards.unmatched_mapping_products,
                                   dashboards.UNMATCHED_MAPPING_PRODUCTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    tables = f"{data_dir}/{folder}"
    result = job(spark, tables)
    expected = rows_of_duck(duck(tables), sql, result.columns)
    assert_same_rows(rows_of_spark(result), expected)
