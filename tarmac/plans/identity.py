"""Traveller identity resolution across bookings.

Two bookings belong to the same traveller when they share passport, surname
and birth date (text compared case-insensitively), or the same loyalty
number; the relation is closed transitively. Each booking gets the smallest
booking id of its cluster and the cluster's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import fold
from tarmac.operators.components import connected_components
from tarmac.operators.grouping import attach_group_aggregates
from tarmac.plans.warehouse import Warehouse

c = F.col


def identity_links(passengers: DataFrame) -> DataFrame:
    """(id, link) pairs: one per booking and each identity key it carries."""
    document = F.when(
        c("passenger_passport_number").isNotNull() & c("last_name").isNotNull() & c("date_of_birth").isNotNull(),
        F.concat_ws(
            "\u0001", F.lit("doc"), fold(c("passenger_passport_number")), fold(c("last_name")),
            c("date_of_birth").cast("string"),
        ),
    )
    loyalty = F.when(c("loyalty_number").isNotNull(), F.concat_ws("\u0001", F.lit("loyalty"), c("loyalty_number")))
    links = passengers.select("id", F.explode(F.array(document, loyalty)).alias("link"))
    return links.where(c("link").isNotNull())


def traveler_identity_clusters(wh: Warehouse) -> DataFrame:
    """Cluster id (smallest booking id) and cluster size for every booking."""
    p = wh.passengers
    labels = connected_components(identity_links(p), p.select("id"))
    sized = attach_group_aggregates(labels, ["component"], [F.count(F.lit(1)).alias("cluster_size")])
    return p.select("id", "passenger_id").join(sized, "id").select(
        "id", "passenger_id", c("component").alias("cluster_id"), "cluster_size"
    )
