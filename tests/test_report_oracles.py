"""Reports against independent DuckDB SQL over the same feeds."""

from __future__ import annotations

import pytest

from silverline.plans import gold, gold_sql
from silverline.plans import sales_reports as R
from silverline.plans import sales_reports_sql as Q
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (R.daily_sales_usd, Q.DAILY_SALES_USD_SQL),
    (R.sales_by_country_month, Q.SALES_BY_COUNTRY_MONTH_SQL),
    (R.revenue_by_category, Q.REVENUE_BY_CATEGORY_SQL),
    (R.top_customers_by_revenue, Q.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (R.customer_order_summary, Q.CUSTOMER_ORDER_SUMMARY_SQL),
    (R.products_never_ordered, Q.PRODUCTS_NEVER_ORDERED_SQL),
    (R.customers_without_orders, Q.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (R.channel_sales_daily, Q.CHANNEL_SALES_DAILY_SQL),
    (R.ecomm_repeat_buyers, Q.ECOMM_REPEAT_BUYERS_SQL),
    (R.ecomm_product_sales, Q.ECOMM_PRODUCT_SALES_SQL),
    (R.customer_country_distribution, Q.CUSTOMER_COUNTRY_DISTRIBUTION_SQL),
    (R.email_domain_summary, Q.EMAIL_DOMAIN_SUMMARY_SQL),
    (R.order_change_audit, Q.ORDER_CHANGE_AUDIT_SQL),
    (R.late_orders_report, Q.LATE_ORDERS_REPORT_SQL),
    (R.rates_in_force_for_orders, Q.RATES_IN_FORCE_FOR_ORDERS_SQL),
    (R.customer_retention_cohorts, Q.CUSTOMER_RETENTION_COHORTS_SQL),
    (gold.gold_sales, gold_sql.GOLD_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)
