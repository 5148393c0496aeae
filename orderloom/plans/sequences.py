"""Products that buyers order one after another.

Sequences grow by one product at a time.  Per buyer and sequence only the
earliest order that completes it is kept, because any later product that can
follow a later completion can follow the earliest one too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import as_integer
from orderloom.plans.common import item_values, post_values, shop_orders
from orderloom.session import shared_work_root
from orderloom.sources.shop import Shop, read_shop

# A sequence is listed if at least one buyer in this many made it.
ONE_BUYER_IN = 10


def purchases(shop: Shop) -> DataFrame:
    """(buyer, product, at): what each account bought in its paid orders; ``at`` sorts a buyer's orders."""
    buyers = post_values(shop.post_meta, {"_customer_user": "buyer"}).select("order_id", as_integer("buyer").alias("buyer"))
    orders = shop_orders(shop, paid_only=True).join(buyers.filter("buyer <> 0"), "order_id")
    products = item_values(shop.item_meta, {"_product_id": "product"}).select("order_item_id", as_integer("product").alias("product"))
    lines = shop.order_items.filter(F.col("order_item_type") == "line_item").select("order_item_id", "order_id")
    return (lines.join(products.filter("product is not null"), "order_item_id").join(orders, "order_id")
            .select("buyer", "product", F.struct("post_date", "order_id").alias("at")).distinct())


def frequent_sequences(bought: DataFrame, folder: str, one_buyer_in: int = ONE_BUYER_IN) -> DataFrame:
    """(sequence, buyers, share) of all sequences of two or more products that enough buyers made.

    ``bought`` is (buyer, product, at).  Each length is one pass, whose table is
    written under ``folder``.  A sequence is only tried with products that often
    follow its last one, and a buyer with very many orders adds rows in
    proportion to these orders.
    """
    spark = bought.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    bought = saved(bought, "bought")
    everyone = bought.select("buyer").distinct().count()
    enough = F.col("buyers") * one_buyer_in >= everyone
    first = bought.groupBy("buyer", "product").agg(F.min("at").alias("at"))
    common = first.groupBy("product").agg(F.count("*").alias("buyers")).filter(enough).select("product")
    bought = bought.join(common, "product", "left_semi")
    made = first.join(common, "product", "left_semi").select("buyer", F.array("product").alias("sequence"), "at")
    later, pairs, length = bought.withColumnRenamed("at", "next_at"), None, 1
    found = spark.createDataFrame([], "sequence array<bigint>, buyers bigint")
    while True:
        length += 1
        if pairs is None:
            tried = made.join(later, "buyer")
        else:
            tried = made.withColumn("last", F.element_at("sequence", -1)).join(pairs, "last").join(later, ["buyer", "product"])
        longer = (tried.filter("next_at > at").groupBy("buyer", F.concat("sequence", F.array("product")).alias("sequence"))
                  .agg(F.min("next_at").alias("at")))
        longer = saved(longer, f"made_{length}")
        counted = saved(longer.groupBy("sequence").agg(F.count("*").alias("buyers")).filter(enough), f"frequent_{length}")
        if counted.isEmpty():
            return found.withColumn("share", F.col("buyers") / F.lit(everyone))
        found = found.unionByName(counted)
        made = longer.join(counted, "sequence", "left_semi")
        if pairs is None:
            pairs = counted.select(F.get("sequence", F.lit(0)).alias("last"), F.get("sequence", F.lit(1)).alias("product"))


def purchase_sequences(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Product sequences over several orders that at least a tenth of all buyers made."""
    folder = f"{shared_work_root(spark)}/orderloom/purchase_sequences/{uuid.uuid4().hex}"
    return frequent_sequences(purchases(read_shop(spark, shop_dir)), folder)
