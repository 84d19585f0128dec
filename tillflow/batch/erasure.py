"""Erase the personal data (PII) of deleted accounts from the users, orders and sales tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.operators.joins import join_lookup
from tillflow.schemas import AMOUNT_TYPE
from tillflow.session import run_concurrently
from tillflow.sources.files import Folder
from tillflow.sources.keyed_tables import KeyedLayout

PII_FIELDS = {
    layouts.USERS: ("login_name", "user_level", "birthday", "gender"),
    layouts.ORDERS: (
        "user_id",
        "consignee",
        "consignee_tel",
        "delivery_address",
        "order_comment",
    ),
    layouts.SALE_DETAILS: ("user_id", "user_gender", "user_age", "user_level"),
}


def _flag_erased_accounts(df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    flags_df = accounts_df.select("user_id", F.lit(True).alias("erased"))
    return join_lookup(df, flags_df, ["user_id"], "left").fillna(False, ["erased"])


def erase_accounts(
    source_store: Folder, accounts_df: DataFrame, target_store: Folder
) -> None:
    """Copy users, orders and sales to ``target_store``, removing PII for each ``user_id`` in ``accounts_df``.

    Matching user rows are dropped and PII columns in their orders and sales are set to null; amounts are kept.
    Only current versions are written, so no file in the target store ever contains the erased data. The source
    store is unchanged and stays readable throughout. Point the jobs at the target store, then delete the source.
    """
    if target_store.path == source_store.path:
        raise ValueError(
            "erase into a new store: superseded files of this one would keep the personal data"
        )

    def rewrite_table(layout: KeyedLayout) -> None:
        df = layout.at(source_store).read()
        if layout is layouts.USERS:
            df = df.join(
                accounts_df.withColumnRenamed("user_id", "id"), "id", "left_anti"
            )
        else:
            # A sale's user_version is a change log offset, which could be used to re-identify the account.
            pii_cols = [
                name
                for name in (*PII_FIELDS[layout], "user_version")
                if name in df.columns
            ]
            redacted_cols = {
                name: F.when(~F.col("erased"), F.col(name)) for name in pii_cols
            }
            df = _flag_erased_accounts(df, accounts_df).withColumns(redacted_cols)
        layout.at(target_store).replace(df)

    run_concurrently(
        source_store.spark, *[partial(rewrite_table, layout) for layout in PII_FIELDS]
    )


def build_erasure_report(
    source_store: Folder, accounts_df: DataFrame, target_store: Folder
) -> DataFrame:
    """Return the erasure flag, count of non-null PII values and amount for each record in ``target_store``."""

    def build_table_report(
        table_name: str, layout: KeyedLayout, amount_col: str | None = None
    ) -> DataFrame:
        key = layout.key[0]
        df = layout.at(target_store).read()
        if layout is layouts.USERS:
            df = df.withColumn("erased", F.lit(False))
        else:
            df = df.join(
                _flag_erased_accounts(
                    layout.at(source_store).read().select(key, "user_id"), accounts_df
                ).drop("user_id"),
                key,
            )
        return df.select(
            F.lit(table_name).alias("store"),
            F.col(key).alias("record_id"),
            "erased",
            sum(F.isnotnull(field).cast("int") for field in PII_FIELDS[layout]).alias(
                "personal_values"
            ),
            (F.col(amount_col) if amount_col else F.lit(None))
            .cast(AMOUNT_TYPE)
            .alias("amount"),
        )

    report_dfs = [
        build_table_report("users", layouts.USERS),
        build_table_report("orders", layouts.ORDERS, "total_amount"),
        build_table_report("sales", layouts.SALE_DETAILS, "sku_price"),
    ]
    return reduce(DataFrame.union, report_dfs)
