"""Device-account graph analysis for tracing abuse across multiple devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.actions import is_claim
from tillflow.operators.coupons import (
    CouponRule,
    compute_presence,
    find_qualifying_windows,
)
from tillflow.operators.graphs import connected_components, find_nearest_sources
from tillflow.operators.joins import join_lookup
from tillflow.sources.scratch import materialize


def _device_account_edges(events: DataFrame) -> DataFrame:
    return materialize(
        events.filter(F.col("mid").isNotNull() & F.col("uid").isNotNull())
        .select("mid", "uid")
        .distinct()
    )


def find_coupon_rings(events: DataFrame) -> DataFrame:
    """Find connected components of devices and accounts in coupon claims. The ring ID is the minimum device ID."""
    edges = _device_account_edges(events.filter(is_claim()))
    # Represent each account by one of its devices to get a much smaller, device-only graph.
    accounts = edges.groupBy("uid").agg(F.min("mid").alias("node"))
    device_edges = join_lookup(edges, accounts, ["uid"]).select(
        F.col("mid").alias("a"), F.col("node").alias("b")
    )
    nodes = (
        edges.select(
            F.lit("device").alias("node_type"),
            F.col("mid").alias("node_id"),
            F.col("mid").alias("node"),
        )
        .distinct()
        .unionByName(
            accounts.select(
                F.lit("account").alias("node_type"),
                F.col("uid").alias("node_id"),
                "node",
            )
        )
    )
    members = materialize(
        join_lookup(
            nodes, connected_components(device_edges), ["node"], "left"
        ).withColumn("component", F.coalesce("component", "node"))
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count_if(F.col("node_type") == "device").alias("ring_devices"),
        F.count_if(F.col("node_type") == "account").alias("ring_accounts"),
    )
    return join_lookup(members, rings, ["component"]).drop("component", "node")


def find_devices_linked_to_alerts(
    events: DataFrame, rule: CouponRule = CouponRule()
) -> DataFrame:
    """Find devices linked to an alerted device via shared accounts, with the nearest one and its hop count."""
    alerted_devices = find_qualifying_windows(
        compute_presence(events, rule), rule
    ).select(F.col("mid").alias("node"))
    edges = _device_account_edges(events)
    # Most accounts use a single device and link to no others. Pruning them up front makes each iteration cheaper.
    shared_account_edges = materialize(
        join_lookup(
            edges,
            edges.groupBy("uid").count().filter(F.col("count") > 1),
            ["uid"],
            "left_semi",
        )
    )
    memberships = shared_account_edges.select(
        F.col("mid").alias("node"), F.col("uid").alias("group")
    )
    return find_nearest_sources(memberships, alerted_devices).toDF(
        "mid", "hops", "source_mid"
    )
