"""Reports for the users of the staging tables: products over time and sellers' sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.history import FETCH_ORDER, rows_differ
from tidemark.operators.records import prepared_feeds
from tidemark.plans.change_reports import LoadTrace, finish
from tidemark.plans.loads import build_table
from tidemark.plans.specs import SPECS
from tidemark.session import configure, fresh_path
from tidemark.sources.landed import LandedFeeds


def product_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every version that a product's row has had, with the time from and to which it was valid.

    A version begins with the fetch after which the row is new or differs in any column, and
    ends where the next one begins; the current versions have no ``valid_to``.
    """
    configure(spark)
    spec = SPECS["products"]
    trace = LoadTrace(LandedFeeds(spark, root), spec, distinct=False)
    begins = F.col("before").isNull() | rows_differ(F.col("before"), F.col("after"), spec.table_columns)
    fetched = trace.feed.outcomes().select(*FETCH_ORDER, F.col("stamp").alias("valid_from"))
    versions = trace.history.filter(begins).select(*FETCH_ORDER, "after.*").join(fetched, FETCH_ORDER)
    by_age = Window.partitionBy("product_id").orderBy(*FETCH_ORDER)
    types = dict(spec.columns, md5_hash="string")
    history = versions.select(
        "product_id", F.row_number().over(by_age).cast("bigint").alias("version"), "valid_from",
        F.lead("valid_from").over(by_age).alias("valid_to"),
        *[F.col(c).cast(types[c]).alias(c) for c in spec.table_columns if c != "product_id"])
    target = target or fresh_path(spark, "product-history")
    history.write.mode("errorifexists").parquet(target)
    trace.feed.close()
    return spark.read.parquet(target)


def seller_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and month of order: orders, items, revenue, freight and those orders' ratings.

    Items without a seller, and those whose order is unknown or undated, form groups of their
    own (NULL), so that no sale is left out.  Everything is summed per order before it meets
    the other tables; a seller with a large share of all items is then spread over its orders.
    """
    configure(spark)
    landed = LandedFeeds(spark, root)
    feeds = prepared_feeds(landed, (SPECS["orders"], SPECS["order_items"], SPECS["feedback"]))
    orders, items, feedback = (build_table(landed, SPECS[name], feed) for name, feed in feeds.items())
    months = orders.select("order_id", F.trunc("order_date", "month").alias("order_month"))
    ratings = feedback.filter(F.col("rating").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("stars"))
    sold = (items.groupBy("order_id", "seller_id")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
                 F.sum("freight_value").alias("freight"))
            .join(months, "order_id", "left").join(ratings, "order_id", "left"))

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0))

    report = sold.groupBy("seller_id", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
        total("revenue").cast("decimal(38,18)").alias("revenue"),
        total("freight").cast("decimal(38,18)").alias("freight"),
        total("ratings").cast("bigint").alias("ratings"),
        (F.sum("stars") / F.sum("ratings")).cast("double").alias("avg_rating"))
    return finish(report, list(feeds.values()))
