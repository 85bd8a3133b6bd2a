"""Customer history, identity resolution and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.functions import mailbox, sha256_hex
from silverline.functions.dates import batch_time
from silverline.operators.graph import text_components
from silverline.plans import silver as S
from silverline.sources.messages import unpack_messages

_VERSIONED = ("customer_id", "customer_name", "address", "city", "postalcode", "country", "phone",
              "credit_card")


def customer_history_scd2(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every version of each curated customer (by lower-cased email) with validity times.

    A batch opens a new version when any curated column differs from the current
    version (NULLs equal). Versions are found by comparing each batch's row with
    the previous batch's row of the same email, so history needs one window per
    email, sized by its deliveries.
    """
    curated = S.curate_customers(Bronze(spark, bronze_dir).store_customer_feed).where(
        F.col("email").isNotNull())
    per_batch = S.customer_changes(curated)
    w = Window.partitionBy("email").orderBy("batch")
    row = F.struct(*[F.col(c) for c in _VERSIONED])
    flagged = per_batch.withColumn("_prev", F.lag(row).over(w)).where(
        F.col("_prev").isNull() | ~row.eqNullSafe(F.col("_prev")))
    versions = flagged.withColumn("valid_from", batch_time("batch")).withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("email").orderBy("batch")))
    return versions.select(
        "email", *_VERSIONED, "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _identifier(prefix: str, value: F.Column) -> F.Column:
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(prefix), value))


def identity_links(b: Bronze) -> tuple[DataFrame, DataFrame]:
    """Identifier nodes and the links between identifiers of one record.

    ``c:`` customer id, ``e:`` SHA-256 of the mailbox, ``p:`` SHA-256 of the phone
    without spaces. Raw emails and phones never leave this function.
    """
    def email_id(col: str) -> F.Column:
        box = mailbox(col)
        return F.when(box != "", _identifier("e:", sha256_hex(box)))

    def phone_id(col: str) -> F.Column:
        digits = F.regexp_replace(F.col(col), " ", "")
        return F.when(digits != "", _identifier("p:", sha256_hex(digits)))

    store = b.store_customer_feed.select(
        _identifier("c:", F.col("customer_id").cast("string")).alias("a"),
        email_id("email").alias("b"), phone_id("phone").alias("c"))
    ecomm = unpack_messages(b.ecomm_message).select(
        F.lit(None).cast("string").alias("a"), email_id("email").alias("b"), phone_id("phone").alias("c"))
    records = store.unionByName(ecomm)
    ids = F.filter(F.array("a", "b", "c"), lambda x: x.isNotNull())
    with_ids = records.select(ids.alias("ids")).where(F.size("ids") > 0)
    nodes = with_ids.select(F.explode("ids").alias("node")).distinct()
    # Link every identifier of a record to the record's first identifier: a star per record.
    edges = with_ids.where(F.size("ids") > 1).select(
        F.col("ids")[0].alias("u"), F.explode(F.slice("ids", 2, 2)).alias("v")).distinct()
    return nodes, edges


def customer_identity_graph(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each identifier with its entity (least identifier of its connected group) and group size."""
    nodes, edges = identity_links(Bronze(spark, bronze_dir))
    comp = text_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("identifier"), F.col("component").alias("entity"), "size")


def customer_features(b: Bronze) -> DataFrame:
    """Recency (days before the last order date), frequency and US-dollar spend per customer."""
    o = S.orders_state(b.store_order_feed, b.rate_feed).where(F.col("customer_id").isNotNull())
    last_day = o.agg(F.max("order_date")).first()[0]
    per = o.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(F.col("sale_price_usd").cast("double")), F.lit(0.0)).alias("monetary_usd"),
    )
    recency = F.datediff(F.lit(last_day), F.col("last_order_date")) if last_day else F.lit(None)
    return per.withColumn("recency_days", F.coalesce(recency, F.lit(0)).cast("double"))


def customer_segments_kmeans(spark: SparkSession, bronze_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of customers over standardised recency, log frequency and log spend."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = customer_features(Bronze(spark, bronze_dir)).withColumn(
        "log_frequency", F.log1p("frequency")).withColumn(
        "log_monetary", F.log1p(F.greatest(F.col("monetary_usd"), F.lit(0.0))))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "log_frequency", "log_monetary"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
        "monetary_usd", F.col("segment").cast("int").alias("segment"))
