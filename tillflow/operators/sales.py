"""Sale details: order lines enriched with order header and buyer attributes."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.actions import ITEM_ACTIONS
from tillflow.functions.numbers import cast_money_total, coalesce_zero
from tillflow.functions.people import age_band, age_on
from tillflow.functions.times import SECOND_MS, arrival_ms, day_of
from tillflow.functions.tokens import tokenize
from tillflow.operators.joins import join_lookup
from tillflow.operators.keyed import top_n_per_key
from tillflow.operators.ordered import max_before, min_after, with_running_aggregates
from tillflow.operators.orders import get_latest_lines, get_latest_orders
from tillflow.operators.users import get_latest_users

SALE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "sku_name",
    "dt",
)


def order_header_columns() -> list[Column | str]:
    """Return the order header columns included in a sale record."""
    return [
        F.col("id").alias("order_id"),
        "order_status",
        "create_time",
        "user_id",
        F.col("create_date").alias("dt"),
    ]


def order_line_columns() -> list[Column | str]:
    """Return the order line columns included in a sale record."""
    return [
        "order_id",
        F.col("id").alias("order_detail_id"),
        "sku_id",
        "sku_name",
        F.col("order_price").alias("sku_price"),
    ]


def message_version(messages: DataFrame) -> Column:
    """Build a version struct that sorts in producer order. ``row_pos`` breaks ties within one change event."""
    row_pos = F.col("row_pos") if "row_pos" in messages.columns else F.lit(0)
    return F.struct("msg_id", row_pos.alias("row_pos"))


def join_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to their order headers, keeping both versions, the quantity and the creation time."""
    headers = orders.select(
        *order_header_columns(),
        "create_ms",
        message_version(orders).alias("header_version"),
    )
    details = lines.select(
        *order_line_columns(), "sku_num", message_version(lines).alias("line_version")
    )
    return join_lookup(details, headers, ["order_id"])


def with_buyer_attributes(
    sales: DataFrame, users: DataFrame, as_of_date: date, default_age: int | None = 0
) -> DataFrame:
    """Add the buyer's gender, level and age. Sales with no matching user are kept and get ``default_age``."""
    buyers = users.select(
        F.col("id").alias("user_id"),
        F.col("gender").alias("user_gender"),
        age_on(F.col("birthday"), as_of_date).alias("user_age"),
        "user_level",
        message_version(users).alias("user_version"),
    )
    age = F.when(F.col("user_version").isNull(), default_age).otherwise(
        F.col("user_age")
    )
    base_sales = sales.drop(*[name for name in buyers.columns if name != "user_id"])
    return join_lookup(base_sales, buyers, ["user_id"], "left").withColumn(
        "user_age", age
    )


def sale_details(
    headers: DataFrame, lines: DataFrame, users: DataFrame, as_of_date: date
) -> DataFrame:
    """Join the latest line, order and buyer versions from the full message history, regardless of arrival time."""
    return with_buyer_attributes(
        join_orders_and_lines(get_latest_orders(headers), get_latest_lines(lines)),
        get_latest_users(users),
        as_of_date,
    )


def token_counts(sales: DataFrame) -> DataFrame:
    """Return partial ``sales`` and ``occurrences`` counts to sum per day and token. The null token holds totals."""
    tokens, token = F.col("tokens"), F.col("token")
    term_frequency = F.size(tokens) - coalesce_zero(
        F.array_size(F.array_remove(tokens, token))
    )
    return (
        sales.groupBy("dt", "sku_name")
        .agg(F.count("*").alias("sales"), tokenize(F.col("sku_name")).alias("tokens"))
        .withColumn(
            "token",
            F.explode(
                F.array_append(F.array_distinct(tokens), F.lit(None).cast("string"))
            ),
        )
        .select(
            "dt",
            "token",
            "sales",
            (F.col("sales") * term_frequency).alias("occurrences"),
        )
    )


def daily_purchases(sales: DataFrame, users: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate purchases per day, buyer and product, using the name and price from the latest line."""
    purchases = sales.groupBy("dt", "user_id", "sku_id").agg(
        F.max_by(
            F.struct("sku_name", F.col("sku_price").alias("order_price")),
            "line_version",
        ).alias("newest"),
        coalesce_zero(F.sum("sku_num")).alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        cast_money_total(F.sum(F.col("sku_price") * F.col("sku_num"))).alias(
            "order_amount"
        ),
    )
    return with_buyer_attributes(
        purchases.select("*", "newest.*").drop("newest"), users, as_of_date
    )


def daily_product_activity(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Count actions, orders, and distinct users who viewed, bought or did both, per day and product.

    Pre-aggregates by user to mitigate skew from hot products. Each order has one buyer, so the
    per-user counts can be summed without double counting.
    """
    group_keys = ["dt", "sku_id", "user_id"]
    actions = events.filter(F.col("itemid").isNotNull()).select(
        day_of(F.col("ts")).alias("dt"),
        F.col("itemid").alias("sku_id"),
        F.col("uid").alias("user_id"),
        "evid",
    )
    orders = (
        sales.filter(F.col("sku_id").isNotNull())
        .select(*group_keys, "order_id")
        .distinct()
    )
    has_user = F.col("user_id").isNotNull()
    is_viewer = has_user & (F.col("views") > 0)
    is_buyer = has_user & (F.col("order_count") > 0)
    return (
        actions.unionByName(orders, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *[
                F.count_if(F.col("evid") == action).alias(name)
                for name, action in ITEM_ACTIONS.items()
            ],
            F.count("order_id").alias("order_count"),
        )
        .groupBy("dt", "sku_id")
        .agg(
            *[F.sum(name).alias(name) for name in ITEM_ACTIONS],
            F.count_if(is_viewer).alias("viewers"),
            F.sum("order_count").alias("order_count"),
            F.count_if(is_buyer).alias("buyers"),
            F.count_if(is_viewer & is_buyer).alias("viewing_buyers"),
        )
    )


def sales_by_demographics(sales: DataFrame) -> DataFrame:
    """Build a daily cube of sale count, buyer count and price sum by gender, age band and level.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: gender (4), age band (2) and level (1).
    These are constant per buyer, so distinct buyers are counted at the finest grain and then summed.
    """
    dimensions = ["user_gender", "age_band", "user_level"]
    base_aggs = (
        sales.withColumn("age_band", age_band(F.col("user_age")))
        .groupBy("dt", *dimensions)
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("sku_price").alias("price_sum"),
        )
    )
    grouping_sets = [
        ["dt", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        base_aggs.groupingSets(grouping_sets, "dt", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("buyers").alias("buyers"),
            cast_money_total(F.sum("price_sum")).alias("price_sum"),
        )
        .select("dt", "rolled_up", *dimensions, "sale_count", "buyers", "price_sum")
    )


def best_sellers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top products by amount, using the name from the latest line."""
    product_totals = (
        sales.dropna(subset=["sku_id", "sku_num"])
        .groupBy("dt", "sku_id")
        .agg(
            F.max_by("sku_name", "line_version").alias("sku_name"),
            F.sum("sku_num").alias("units"),
            cast_money_total(F.sum(F.col("sku_price") * F.col("sku_num"))).alias(
                "amount"
            ),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    top_products = top_n_per_key(
        product_totals, ["dt"], [F.desc("amount"), "sku_id"], top_n
    )
    return top_products.select(
        "dt", "sku_id", "pos", "sku_name", "units", "amount", "buyers"
    )


def join_outcomes_by_timeout(
    headers: DataFrame, lines: DataFrame, timeouts_seconds: Sequence[int]
) -> DataFrame:
    """Count the line IDs that would be matched, expired or orphaned under each streaming join timeout.

    Both inputs must contain all valid messages. Arrivals are merged into one timeline per order,
    so each line is only compared with the nearest preceding and following header.
    """
    arrival_time = arrival_ms().alias("at")
    arrivals = headers.select(F.col("id").alias("order_id"), arrival_time).unionByName(
        lines.select("order_id", arrival_time, F.col("id").alias("line_id")),
        allowMissingColumns=True,
    )
    header_time = F.when(F.col("line_id").isNull(), F.col("at"))
    timeline = with_running_aggregates(
        arrivals.distinct(),
        ["order_id"],
        ["at", "line_id"],
        before=max_before(header_time),
        after=min_after(header_time),
    )
    gaps = (
        timeline.filter(F.col("line_id").isNotNull())
        .groupBy("line_id")
        .agg(
            F.min(
                F.least(F.col("at") - F.col("before"), F.col("after") - F.col("at"))
            ).alias("gap")
        )
    )
    gap = F.col("gap")
    outcomes = [
        F.struct(
            F.lit(timeout).alias("wait_seconds"),
            F.count_if(gap <= timeout * SECOND_MS).alias("matched"),
            F.count_if(gap > timeout * SECOND_MS).alias("expired"),
            F.count_if(gap.isNull()).alias("orphaned"),
        )
        for timeout in timeouts_seconds
    ]
    return gaps.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
