"""Every job with reference SQL gives the same rows as that SQL run in DuckDB,
on the regular tables and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from clientele.plans import (baskets, baskets_sql, cltv, cltv_sql, cohorts, cohorts_sql, lifetime,
                             lifetime_sql, lines, lines_sql, personas, personas_sql, rfm, rfm_sql,
                             pareto, returns, sales, similarity, timing, timing_sql)
from support import assert_same_rows, duck, sf_dir

CASES = {
    "load_sheet_lines": (lines.load_sheet_lines_job, lines_sql.LOAD_SHEET_LINES_SQL),
    "profile_lines": (lines.profile_lines_job, lines_sql.PROFILE_LINES_SQL),
    "conform_legacy_lines": (lines.conform_legacy_lines_job, lines_sql.CONFORM_LEGACY_LINES_SQL),
    "drop_null_lines": (lines.drop_null_lines_job, lines_sql.DROP_NULL_LINES_SQL),
    "drop_cancelled_lines": (lines.drop_cancelled_lines_job, lines_sql.DROP_CANCELLED_LINES_SQL),
    "outlier_fences": (lines.outlier_fences_job, rfm_sql.OUTLIER_FENCES_SQL),
    "prepared_lines": (lines.prepared_lines_job, rfm_sql.PREPARED_LINES_SQL),
    "repeated_line_groups": (lines.repeated_line_groups_job, lines_sql.REPEATED_LINE_GROUPS_SQL),
    "sheet_overlap_lines": (lines.sheet_overlap_lines_job, lines_sql.SHEET_OVERLAP_LINES_SQL),
    "combined_line_history": (lines.combined_line_history_job, lines_sql.COMBINED_LINE_HISTORY_SQL),
    "net_customer_revenue": (returns.net_customer_revenue_job, lines_sql.NET_CUSTOMER_REVENUE_SQL),
    "product_names": (lines.product_names_job, lines_sql.PRODUCT_NAMES_SQL),
    "country_line_counts": (lines.country_line_counts_job, lines_sql.COUNTRY_LINE_COUNTS_SQL),
    "entity_counts": (sales.entity_counts_job, lines_sql.ENTITY_COUNTS_SQL),
    "describe_measures": (sales.describe_measures_job, lines_sql.DESCRIBE_MEASURES_SQL),
    "customer_activity": (sales.customer_activity_job, lines_sql.CUSTOMER_ACTIVITY_SQL),
    "product_sales": (sales.product_sales_job, lines_sql.PRODUCT_SALES_SQL),
    "country_summary": (sales.country_summary_job, lines_sql.COUNTRY_SUMMARY_SQL),
    "daily_sales": (sales.daily_sales_job, lines_sql.DAILY_SALES_SQL),
    "monthly_sales": (sales.monthly_sales_job, lines_sql.MONTHLY_SALES_SQL),
    "country_customers": (sales.country_customers_job, lines_sql.COUNTRY_CUSTOMERS_SQL),
    "rfm_metrics": (rfm.rfm_metrics_job, rfm_sql.RFM_METRICS_SQL),
    "rfm_scores": (rfm.rfm_scores_job, rfm_sql.RFM_SCORES_SQL),
    "rfm_segments": (rfm.rfm_segments_job, rfm_sql.RFM_SEGMENTS_SQL),
    "rfm_segment_profile": (rfm.rfm_segment_profile_job, rfm_sql.RFM_SEGMENT_PROFILE_SQL),
    "rfm_monetary_grids": (rfm.rfm_monetary_grids_job, rfm_sql.RFM_MONETARY_GRIDS_SQL),
    "rfm_grid": (rfm.rfm_grid_job, rfm_sql.RFM_GRID_SQL),
    "rfm_exploration_report": (rfm.rfm_exploration_report_job,
                               rfm_sql.RFM_EXPLORATION_REPORT_SQL),
    "rfm_segment_transitions": (rfm.rfm_segment_transitions_job,
                                rfm_sql.RFM_SEGMENT_TRANSITIONS_SQL),
    "rfm_code_members": (rfm.rfm_code_members_job, rfm_sql.RFM_CODE_MEMBERS_SQL),
    "segment_lines": (rfm.segment_lines_job, rfm_sql.SEGMENT_LINES_SQL),
    "monetary_histogram": (rfm.monetary_histogram_job, rfm_sql.MONETARY_HISTOGRAM_SQL),
    "segment_box_stats": (rfm.segment_box_stats_job, rfm_sql.SEGMENT_BOX_STATS_SQL),
    "segment_mean_intervals": (rfm.segment_mean_intervals_job, rfm_sql.SEGMENT_MEAN_INTERVALS_SQL),
    "top_customers": (rfm.top_customers_job, rfm_sql.TOP_CUSTOMERS_SQL),
    "value_concentration": (rfm.value_concentration_job, rfm_sql.VALUE_CONCENTRATION_SQL),
    "scaled_monetary": (rfm.scaled_monetary_job, rfm_sql.SCALED_MONETARY_SQL),
    "segment_product_pareto": (pareto.segment_product_pareto_job,
                               rfm_sql.SEGMENT_PRODUCT_PARETO_SQL),
    "rfm_core_products": (pareto.rfm_core_products_job, rfm_sql.RFM_CORE_PRODUCTS_SQL),
    "customer_totals": (cltv.customer_totals_job, cltv_sql.CUSTOMER_TOTALS_SQL),
    "repeat_rate": (cltv.repeat_rate_job, cltv_sql.REPEAT_RATE_SQL),
    "historical_cltv": (cltv.historical_cltv_job, cltv_sql.HISTORICAL_CLTV_SQL),
    "historical_cltv_tiers": (cltv.historical_cltv_tiers_job, cltv_sql.HISTORICAL_CLTV_TIERS_SQL),
    "historical_cltv_report": (cltv.historical_cltv_report_job,
                               cltv_sql.HISTORICAL_CLTV_REPORT_SQL),
    "cltv_segment_summary": (cltv.cltv_segment_summary_job, cltv_sql.CLTV_SEGMENT_SUMMARY_SQL),
    "assign_cohorts": (cohorts.assign_cohorts_job, cohorts_sql.ASSIGN_COHORTS_SQL),
    "cohort_sizes": (cohorts.cohort_sizes_job, cohorts_sql.COHORT_SIZES_SQL),
    "cohort_activity": (cohorts.cohort_activity_job, cohorts_sql.COHORT_ACTIVITY_SQL),
    "cohort_retention": (cohorts.cohort_retention_job, cohorts_sql.COHORT_RETENTION_SQL),
    "cohort_retention_wide": (cohorts.cohort_retention_wide_job,
                              cohorts_sql.COHORT_RETENTION_WIDE_SQL),
    "cohort_retention_report": (cohorts.cohort_retention_report_job,
                                cohorts_sql.COHORT_RETENTION_REPORT_SQL),
    "cohort_revenue_retention": (cohorts.cohort_revenue_retention_job,
                                 cohorts_sql.COHORT_REVENUE_RETENTION_SQL),
    "age_bands": (personas.age_bands_job, personas_sql.AGE_BANDS_SQL),
    "persona_input_join": (personas.persona_input_join_job, personas_sql.PERSONA_INPUT_JOIN_SQL),
    "persona_report": (personas.persona_report_job, personas_sql.PERSONA_REPORT_SQL),
    "persona_values_age_total": (personas.persona_values_age_total_job,
                                 personas_sql.PERSONA_VALUES_AGE_TOTAL_SQL),
    "persona_tiers_fixed_edges": (personas.persona_tiers_fixed_edges_job,
                                  personas_sql.PERSONA_TIERS_FIXED_EDGES_SQL),
    "classify_new_users": (personas.classify_new_users_job, personas_sql.CLASSIFY_NEW_USERS_SQL),
    "persona_acquisition_value": (personas.persona_acquisition_value_job,
                                  personas_sql.PERSONA_ACQUISITION_VALUE_SQL),
    "persona_drill_down": (personas.persona_drill_down_job, personas_sql.PERSONA_DRILL_DOWN_SQL),
    "lifetime_summary": (lifetime.lifetime_summary_job, lifetime_sql.LIFETIME_SUMMARY_SQL),
    "expected_order_value_fixed": (lifetime.expected_order_value_fixed_job,
                                   lifetime_sql.EXPECTED_ORDER_VALUE_FIXED_SQL),
    "invoice_baskets": (baskets.invoice_baskets_job, baskets_sql.INVOICE_BASKETS_SQL),
    "basket_sizes": (baskets.basket_sizes_job, baskets_sql.BASKET_SIZES_SQL),
    "similar_products": (similarity.similar_products_job, baskets_sql.SIMILAR_PRODUCTS_SQL),
    "follow_up_products": (timing.follow_up_products_job, timing_sql.FOLLOW_UP_PRODUCTS_SQL),
    "reorder_reminders": (timing.reorder_reminders_job, timing_sql.REORDER_REMINDERS_SQL),
    "customer_base_flow": (timing.customer_base_flow_job, timing_sql.CUSTOMER_BASE_FLOW_SQL),
    "item_basket_counts": (baskets.item_basket_counts_job, baskets_sql.ITEM_BASKET_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    data = sf_dir(folder)
    assert_same_rows(job(spark, data), duck(data), sql)
