"""Stores that passengers visit together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import fold, is_blank
from tarmac.plans.warehouse import Warehouse
from tarmac.session import Scratch

MIN_SHARE = 0.001


def store_combinations(spark: SparkSession, raw_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Sets of two or more stores that at least ``min_share`` of all baskets contain, with their share and lift.

    A basket holds the stores where one passport bought on one flight, in any spelling. A lift above 1 says that the
    stores are visited together more often than by chance.
    """
    keys = ("passenger_passport_number", "flight_number", "store_name")
    sales = Warehouse.open(spark, raw_dir).retail.where(reduce(lambda a, b: a & b, [~is_blank(k) for k in keys]))
    names = sales.groupBy(fold("store_name").alias("store")).agg(F.min("store_name").alias("store_name"))
    visits = sales.select(*[fold(k).alias(k) for k in keys[:2]], fold("store_name").alias("store")).distinct().join(names, "store")
    baskets = Scratch(spark).store(visits.groupBy(*keys[:2]).agg(F.collect_set("store_name").alias("items")).select("items"), "baskets")
    n = baskets.count()
    sets = FPGrowth(itemsCol="items", minSupport=min_share).fit(baskets).freqItemsets.withColumn("stores", F.array_sort("items"))
    single = sets.where(F.size("stores") == 1).select(F.col("stores")[0].alias("store"), (F.col("freq") / n).alias("alone"))
    chance = (
        sets.where(F.size("stores") > 1).select("stores", "freq", F.explode("stores").alias("store")).join(single, "store")
        .groupBy("stores", "freq").agg(F.product("alone").alias("chance"))
    )
    return chance.select("stores", F.col("freq").alias("baskets"), (F.col("freq") / n).alias("share"), (F.col("freq") / n / F.col("chance")).alias("lift"))
