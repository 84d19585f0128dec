"""Change data capture (CDC): route database change log entries and derive order metrics from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import cast_money_total, coalesce_zero, parse_amount
from tillflow.functions.times import day_of_text, is_time_text, millis_of_text
from tillflow.operators.joins import join_lookup
from tillflow.operators.ordered import max_before, with_running_aggregates

SHOP_DATABASE = "shop"
UNPAID_STATUS = "1"
CANCELLED_STATUS = "5"


@dataclass(frozen=True)
class RoutingConfig:
    """The source database and the (table, operation) pairs to forward, each to the topic named after its table.

    By default only inserts are forwarded for orders, and deletes are never forwarded.
    """

    database: str = SHOP_DATABASE
    passing: Sequence[tuple[str, str]] = (
        ("order_info", "INSERT"),
        ("order_detail", "INSERT"),
        ("user_info", "INSERT"),
        ("user_info", "UPDATE"),
    )

    def passes(self) -> Column:
        """Return a predicate for the entries to forward; null counts as false."""
        is_allowed = F.lit(False)
        for table, operation in self.passing:
            is_allowed |= (F.col("table_name") == table) & (F.col("op") == operation)
        return (
            (F.col("db_name") == self.database)
            & (F.col("entry_type") == "ROWDATA")
            & is_allowed
        )


def image_field(image: Column, name: str) -> Column:
    """Return the value of a row image's last field called ``name``, or null if there is none."""
    reversed_image = F.reverse(image)
    return F.get(
        reversed_image["value"],
        (F.array_position(reversed_image["name"], name) - 1).cast("int"),
    )


def image_json(image: Column) -> Column:
    """Convert a row image to a JSON object of strings, skipping null names and keeping the last of duplicate names."""
    names = image["name"]

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return (
            F.array_position(F.slice(names, index + 2, F.size(names)), field["name"])
            == 0
        )

    has_valid_names = F.size(F.array_except(names, F.array(F.lit(None)))) == F.size(
        names
    )
    return F.to_json(
        F.map_from_entries(
            F.when(has_valid_names, image).otherwise(
                F.filter(image, is_last_occurrence)
            )
        )
    )


def explode_row_images(entries: DataFrame, routing: RoutingConfig) -> DataFrame:
    """Explode forwarded entries into one row per ``image``, with its position in the entry as ``row_pos``."""
    return (
        entries.filter(routing.passes())
        .select(
            "seq",
            "ts",
            "table_name",
            "op",
            F.posexplode("row_images").alias("row_pos", "image"),
        )
        .filter(F.col("image").isNotNull())
    )


def build_change_messages(entries: DataFrame, routing: RoutingConfig) -> DataFrame:
    """Build one topic message per changed row, holding all its columns as JSON."""
    return explode_row_images(entries, routing).select(
        F.col("table_name").alias("topic"),
        F.col("seq").alias("msg_id"),
        "row_pos",
        "ts",
        image_json(F.col("image")).alias("value"),
    )


def audit_change_log(
    entries: DataFrame, routing: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Count deliveries, distinct entries and row images per kind of entry, with its time range and forwarded flag."""
    group_keys = ["db_name", "table_name", "entry_type", "op"]
    image_count = coalesce_zero(F.array_size(F.array_compact("row_images")))
    return (
        entries.groupBy(*group_keys, "seq", "ts", image_count.alias("images"))
        .agg(F.count("*").alias("deliveries"))
        .groupBy(
            *group_keys, F.coalesce(routing.passes(), F.lit(False)).alias("forwarded")
        )
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("entries"),
            F.sum("images").alias("images"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def order_changes(entries: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Return every order insert, update and delete, with the columns stored in the order mirror.

    Inserts with a valid payment deadline carry it as ``expire_ms``.
    """
    routing = RoutingConfig(
        database,
        tuple(
            ("order_info", operation) for operation in ("INSERT", "UPDATE", "DELETE")
        ),
    )
    image = F.col("image")
    deadline = F.when(F.col("op") == "INSERT", image_field(image, "expire_time"))
    passthrough_fields = [
        "id",
        "user_id",
        "order_status",
        "create_time",
        "operate_time",
        "tracking_no",
    ]
    return (
        explode_row_images(entries, routing)
        .select(
            "seq",
            "row_pos",
            "ts",
            "op",
            *[image_field(image, name).alias(name) for name in passthrough_fields],
            parse_amount(image_field(image, "total_amount")).alias("total_amount"),
            F.when(is_time_text(deadline), millis_of_text(deadline)).alias("expire_ms"),
        )
        .filter(F.col("id").isNotNull())
    )


def payment_timeouts(changes: DataFrame, as_of_ms: int) -> DataFrame:
    """Return orders unpaid at a deadline before ``as_of_ms``. Requires the full ``order_changes`` history of each order."""
    log_position = F.struct("seq", "row_pos")
    is_delete = F.col("op") == "DELETE"
    past_deadline = (
        changes.filter(F.col("expire_ms").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct("user_id", "expire_ms"), log_position).alias("order"))
        .filter(F.col("order.expire_ms") < as_of_ms)
    )
    is_unpaid = ~is_delete & (F.col("order_status") == UNPAID_STATUS)
    return (
        join_lookup(changes, past_deadline, ["id"])
        .groupBy("id", "order")
        .agg(
            F.max_by(
                is_unpaid, F.when(F.col("ts") <= F.col("order.expire_ms"), log_position)
            ).alias("timed_out"),
            F.max_by(
                F.when(is_delete, "deleted").otherwise(F.col("order_status")),
                log_position,
            ).alias("last_status"),
        )
        .filter("timed_out")
        .select("id", "order.*", "last_status")
    )


def deleted_accounts(entries: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Return the ``user_id`` of every account whose latest change is a delete."""
    routing = RoutingConfig(
        database,
        tuple(("user_info", operation) for operation in ("INSERT", "UPDATE", "DELETE")),
    )
    return (
        explode_row_images(entries, routing)
        .groupBy(image_field(F.col("image"), "id").alias("user_id"))
        .agg(F.max_by("op", F.struct("seq", "row_pos")).alias("op"))
        .filter(F.col("user_id").isNotNull() & (F.col("op") == "DELETE"))
        .select("user_id")
    )


def net_revenue(changes: DataFrame) -> DataFrame:
    """Compute daily gross revenue from order inserts, the amounts later cancelled or deleted, and net revenue."""
    log_position = F.struct("seq", "row_pos")
    is_valid_insert = (
        (F.col("op") == "INSERT")
        & F.col("total_amount").isNotNull()
        & is_time_text(F.col("create_time"))
    )
    order_outcome = F.when(F.col("op") == "DELETE", "deleted").when(
        F.col("order_status") == CANCELLED_STATUS, "cancelled"
    )
    sale = F.struct(day_of_text(F.col("create_time")).alias("dt"), "total_amount")

    def sum_amount_for(outcome: str) -> Column:
        return cast_money_total(
            F.sum(F.when(F.col("fate") == outcome, F.col("sale.total_amount")))
        )

    return (
        changes.groupBy("id")
        .agg(
            F.max_by(sale, F.when(is_valid_insert, log_position)).alias("sale"),
            F.max_by(order_outcome, log_position).alias("fate"),
        )
        .filter(F.col("sale").isNotNull())
        .groupBy(F.col("sale.dt").alias("dt"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("sale.total_amount").alias("gross_amount"),
            sum_amount_for("cancelled").alias("cancelled_amount"),
            sum_amount_for("deleted").alias("deleted_amount"),
        )
        .withColumn(
            "net_amount",
            cast_money_total(
                F.col("gross_amount")
                - F.col("cancelled_amount")
                - F.col("deleted_amount")
            ),
        )
    )


def summarize_status_transitions(changes: DataFrame) -> DataFrame:
    """Count order status transitions, with the mean and maximum time spent in the previous status."""
    order_by = ["seq", "row_pos"]
    previous = max_before(F.struct(*order_by, "order_status", "ts"))
    statuses = (
        changes.filter((F.col("op") != "DELETE") & F.col("order_status").isNotNull())
        .select("id", *order_by, "order_status", "ts")
        .distinct()
    )
    status_changes = (
        with_running_aggregates(statuses, ["id"], order_by, previous=previous)
        .filter(~F.col("order_status").eqNullSafe(F.col("previous.order_status")))
        .drop("previous")
    )
    duration = F.col("ts") - F.col("previous.ts")
    return (
        with_running_aggregates(status_changes, ["id"], order_by, previous=previous)
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.order_status").alias("from_status"),
            F.col("order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("id").alias("order_count"),
            F.avg(duration).alias("mean_ms"),
            F.max(duration).alias("max_ms"),
        )
    )
