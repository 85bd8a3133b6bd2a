"""The silver jobs against independent DuckDB SQL over the same feeds."""

from __future__ import annotations

import pytest

from silverline.plans import curation as C
from silverline.plans import oracle_sql as O
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (C.silver_store_orders, O.SILVER_STORE_ORDERS_SQL),
    (C.silver_currency, O.SILVER_CURRENCY_SQL),
    (C.silver_geolocation, O.SILVER_GEOLOCATION_SQL),
    (C.silver_products, O.SILVER_PRODUCTS_SQL),
    (C.silver_store_customers, O.SILVER_STORE_CUSTOMERS_SQL),
    (C.silver_web_logs, O.SILVER_WEB_LOGS_SQL),
    (C.silver_ecommerce, O.SILVER_ECOMMERCE_SQL),
    (C.silver_ecommerce_by_order, O.SILVER_ECOMMERCE_BY_ORDER_SQL),
    (C.orphan_orders, O.ORPHAN_ORDERS_SQL),
    (C.store_orders_as_of, O.STORE_ORDERS_AS_OF_SQL),
    (C.orders_rejected_unknown_currency, O.ORDERS_REJECTED_UNKNOWN_CURRENCY_SQL),
    (C.ecomm_quarantine, O.ECOMM_QUARANTINE_SQL),
    (C.silver_geolocation_history, O.SILVER_GEOLOCATION_HISTORY_SQL),
    (C.orders_unknown_currency_daily, O.ORDERS_UNKNOWN_CURRENCY_DAILY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pure_states_match_sql(spark, scale):
    from silverline.config import Bronze
    from silverline.plans import silver as S

    folder = data_dir(scale)
    b = Bronze(spark, folder)
    assert_same_rows(S.currency_state(b.rate_feed), O.SILVER_CURRENCY_SQL, folder)
    assert_same_rows(S.products_state(b.product_feed), O.SILVER_PRODUCTS_SQL, folder)
    assert_same_rows(S.ecommerce_state(b.ecomm_message, b.rate_feed), O.SILVER_ECOMMERCE_SQL, folder)
