"""Loading and preparing the order tables shared by the order jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.operators.quality import clean_rows
from curata.operators.schema import FEED_V2_ALIASES, ORDER_CONTRACT, align
from curata.sources.tables import read_table

LANDING = "order_landing"
FEED_V2 = "order_feed_v2"
PRODUCTS = "products"
EVENT_LOG = "event_log"

# Columns carried past alignment: arrival time orders the dedup, batch ties
# rows to their load day.
CARRY = ("ingested_at", "batch_id")
CONTRACT_COLUMNS = [f.name for f in ORDER_CONTRACT.fields]


def landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING)


def feed_v2(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_V2)


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRODUCTS)


def aligned_landing(spark: SparkSession, root: str, carry=CARRY) -> DataFrame:
    return align(landing(spark, root), ORDER_CONTRACT, carry=carry)


def aligned_feed(spark: SparkSession, root: str, carry=CARRY) -> DataFrame:
    return align(feed_v2(spark, root), ORDER_CONTRACT, aliases=FEED_V2_ALIASES, carry=carry)


def clean_landing(spark: SparkSession, root: str, carry=CARRY) -> DataFrame:
    """Clean landed orders (valid, first arrival per order_id), carried columns kept."""
    return clean_rows(aligned_landing(spark, root, carry))
