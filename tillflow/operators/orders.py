"""Cleaning, deduplication and reporting for order headers and lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import (
    cast_money_total,
    coalesce_zero,
    parse_amount,
    parse_quantity,
)
from tillflow.functions.people import mask_phone
from tillflow.functions.times import (
    SECOND_MS,
    arrival_ms,
    day_of_text,
    hour_of_text,
    millis_of_text,
    trunc_div,
)
from tillflow.operators.graphs import find_roots
from tillflow.operators.joins import join_lookup
from tillflow.operators.keyed import latest_per_key
from tillflow.operators.ordered import max_before, rows_before, with_running_aggregates
from tillflow.operators.screening import filter_valid


def clean_headers(messages: DataFrame) -> DataFrame:
    """Keep valid header messages, parse the amount, mask the phone, and derive creation date, hour and time."""
    create_time = F.col("create_time")
    return filter_valid(messages, "order_info").withColumns(
        {
            "total_amount": parse_amount(F.col("total_amount")),
            "consignee_tel": mask_phone(F.col("consignee_tel")),
            "create_date": day_of_text(create_time),
            "create_hour": hour_of_text(create_time),
            "create_ms": millis_of_text(create_time),
        }
    )


def cast_order_lines(messages: DataFrame) -> DataFrame:
    """Cast line price and quantity to numeric types. Invalid values become null."""
    return messages.withColumns(
        {
            "order_price": parse_amount(F.col("order_price")),
            "sku_num": parse_quantity(F.col("sku_num")),
        }
    )


def clean_lines(messages: DataFrame) -> DataFrame:
    """Keep valid line messages and cast their numeric columns. Lines with an invalid quantity are retained."""
    return cast_order_lines(filter_valid(messages, "order_detail"))


def get_latest_orders(messages: DataFrame) -> DataFrame:
    """Return the latest valid version of each order."""
    return latest_per_key(clean_headers(messages), ["id"], ["msg_id"])


def get_latest_lines(messages: DataFrame) -> DataFrame:
    """Return the latest valid version of each order line."""
    return latest_per_key(clean_lines(messages), ["id"], ["msg_id"])


def revenue_by_hour(orders: DataFrame) -> DataFrame:
    """Aggregate order count and amount per hour across all statuses, and add the daily total amount."""
    return (
        orders.groupBy("create_date", "create_hour")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("order_amount"),
        )
        .withColumn(
            "day_amount",
            cast_money_total(
                F.sum("order_amount").over(Window.partitionBy("create_date"))
            ),
        )
    )


def revenue_by_province(orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct buyers and amount per day and province, ranked by amount within each day."""
    return (
        orders.groupBy(F.col("create_date").alias("dt"), "province_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("total_amount").alias("order_amount"),
        )
        .withColumn(
            "amount_rank",
            F.rank().over(Window.partitionBy("dt").orderBy(F.desc("order_amount"))),
        )
    )


def with_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each user's orders chronologically, flag the first, and add the seconds since the previous order."""
    sequenced_orders = with_running_aggregates(
        orders.select("id", "user_id", "create_time", "create_ms"),
        ["user_id"],
        ["create_ms", "id"],
        earlier=rows_before(),
        previous_ms=max_before("create_ms"),
    )
    has_user = F.col("user_id").isNotNull()
    gap_seconds = trunc_div(F.col("create_ms") - F.col("previous_ms"), SECOND_MS)
    return sequenced_orders.select(
        "id",
        "user_id",
        "create_time",
        F.when(has_user, F.col("earlier") + 1).alias("order_no"),
        (has_user & (F.col("earlier") == 0)).alias("is_first"),
        F.when(has_user, gap_seconds).alias("seconds_since_previous"),
    )


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Label each line as 'matched' or 'line_only', and each order without lines as 'header_only'.

    Implements a full outer join as the union of a left join and an anti join, because Spark cannot
    split skewed keys in a full outer join.
    """
    headers = orders.select(
        F.col("id").alias("order_id"),
        F.col("create_date").alias("dt"),
        "total_amount",
        arrival_ms().alias("header_ms"),
    )
    details = lines.select(
        "order_id",
        F.col("id").alias("order_detail_id"),
        F.col("order_price").alias("sku_price"),
        arrival_ms().alias("line_ms"),
    )
    unmatched_headers = headers.join(
        details.select("order_id").distinct(), "order_id", "left_anti"
    )
    match_status = (
        F.when(F.col("line_ms").isNull(), "header_only")
        .when(F.col("header_ms").isNull(), "line_only")
        .otherwise("matched")
    )
    return (
        join_lookup(details, headers, ["order_id"], "left")
        .unionByName(unmatched_headers, allowMissingColumns=True)
        .select(
            "order_id",
            "order_detail_id",
            match_status.alias("match_status"),
            "dt",
            "total_amount",
            "sku_price",
            (F.col("line_ms") - F.col("header_ms")).alias("gap_ms"),
        )
    )


def check_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each order's amount with the sum of its lines and classify any mismatch."""
    line_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count("sku_num").alias("with_quantity"),
        F.sum(F.col("order_price") * F.col("sku_num")).alias("line_amount"),
    )
    difference = cast_money_total(
        F.col("total_amount") - cast_money_total("line_amount")
    )
    check_result = (
        F.when(F.col("line_count").isNull(), "no_lines")
        .when(F.col("with_quantity") < F.col("line_count"), "bad_quantity")
        .when(difference == 0, "equal")
        .when(difference > 0, "header_higher")
        .otherwise("header_lower")
    )
    return (
        orders.select(F.col("id").alias("order_id"), "total_amount")
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            coalesce_zero("line_count").alias("line_count"),
            cast_money_total("line_amount").alias("line_amount"),
            difference.alias("difference"),
            check_result.alias("verdict"),
        )
    )


def summarize_order_families(orders: DataFrame) -> DataFrame:
    """Resolve split orders to their root order, and add the order count and amount per root.

    An order whose parent chain reaches a cycle is flagged as ``looped`` and has no root or totals.
    """
    nodes = orders.select(
        "id", F.nullif("parent_order_id", F.lit("")).alias("parent"), "total_amount"
    )
    orders_with_root = find_roots(nodes)
    family_totals = orders_with_root.groupBy("root_id").agg(
        F.count("*").alias("family_orders"),
        F.sum("total_amount").alias("family_amount"),
    )
    return join_lookup(orders_with_root, family_totals, ["root_id"], "left").select(
        "id",
        "root_id",
        "depth",
        "family_orders",
        "family_amount",
        F.col("root_id").isNull().alias("looped"),
    )
