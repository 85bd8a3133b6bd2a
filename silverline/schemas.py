"""Declared schemas of the bronze feeds and the silver tables, with their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline.config import FolderLayout

STORE_CUSTOMER_FEED = (
    "customer_id BIGINT, customer_name STRING, address STRING, city STRING, postalcode STRING, "
    "country STRING, phone STRING, email STRING, credit_card STRING, updated_at TIMESTAMP"
)
STORE_ORDER_FEED = (
    "order_number BIGINT, customer_id BIGINT, product_id BIGINT, order_date STRING, units INT, "
    "sale_price FLOAT, currency STRING, order_mode STRING, sale_price_usd FLOAT, updated_at TIMESTAMP"
)
PRODUCT_FEED = "product_id BIGINT, product_name STRING, product_category STRING, updated_at TIMESTAMP"
RATE_FEED = "currency_value FLOAT, currency_name STRING, updated_at TIMESTAMP"
IP_RANGE_FEED = "ip1 BIGINT, ip2 BIGINT, country_code STRING, country_name STRING, updated_at TIMESTAMP"
WEB_LOG_FEED = (
    "time STRING, remote_ip STRING, request STRING, response STRING, agent STRING, "
    "bytes STRING, referrer STRING"
)
ECOMM_MESSAGE = "sequence_number BIGINT, enqueued_at TIMESTAMP, body BINARY"
ECOMM_FIELDS = (
    "customer_name", "address", "city", "country", "currency", "email", "order_date",
    "order_mode", "order_number", "phone", "postalcode", "product_name", "sale_price",
)

SILVER_CURRENCY = "currency_value FLOAT, currency_name STRING, updated_at TIMESTAMP"
SILVER_GEOLOCATION = IP_RANGE_FEED
SILVER_CUSTOMERS = STORE_CUSTOMER_FEED
SILVER_PRODUCTS = PRODUCT_FEED
SILVER_ORDERS = (
    "order_number BIGINT, customer_id BIGINT, product_id BIGINT, order_date DATE, units INT, "
    "sale_price FLOAT, currency STRING, order_mode STRING, sale_price_usd FLOAT, updated_at TIMESTAMP"
)
SILVER_LOGS = (
    "time STRING, remote_ip STRING, country_name STRING, ip_number BIGINT, request STRING, "
    "response STRING, agent STRING, updated_at TIMESTAMP"
)
SILVER_ECOMMERCE = (
    "customer_name STRING, address STRING, city STRING, country STRING, currency STRING, "
    "email STRING, order_date DATE, order_mode STRING, order_number BIGINT, phone STRING, "
    "postalcode STRING, product_name STRING, sale_price FLOAT, sale_price_usd FLOAT, "
    "updated_at TIMESTAMP"
)
SNAPSHOT_ORDERS = (
    "order_number BIGINT, customer_id BIGINT, product_id BIGINT, order_date DATE, units INT, "
    "sale_price FLOAT, currency STRING, order_mode STRING, updated_at TIMESTAMP"
)
SNAPSHOT_PRODUCTS = (
    "product_code BIGINT, product_name STRING, product_category STRING, updated_at TIMESTAMP"
)
CONTACTS = (
    "id BIGINT, first_name STRING, last_name STRING, email STRING, created TIMESTAMP, "
    "updated TIMESTAMP"
)
TYPED_RATINGS = "user_id STRING, movie_id STRING, rating DOUBLE, timestamp TIMESTAMP"


#: The feeds as their sources deliver them: CSV without a header, columns in this order,
#: with rates in a folder per currency; JSON lines; Avro messages.
DELIVERED_FILES = {
    "store_customer_feed": FolderLayout("csv", STORE_CUSTOMER_FEED),
    "store_order_feed": FolderLayout("csv", STORE_ORDER_FEED),
    "product_feed": FolderLayout("csv", PRODUCT_FEED),
    "rate_feed": FolderLayout("csv", RATE_FEED, tag="folder_code"),
    "ip_range_feed": FolderLayout("csv", IP_RANGE_FEED),
    "web_log_feed": FolderLayout("json", WEB_LOG_FEED),
    "ecomm_message": FolderLayout("avro", ECOMM_MESSAGE),
}


def struct_type(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_type(ddl).fields]


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Selects the declared columns in declared order, cast to the declared types.

    Values that do not fit the type become NULL (``try_cast``).
    """
    fields = struct_type(ddl).fields
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
