"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import (
    activity,
    coupons,
    dashboard,
    feeds,
    orders,
    predictions,
    sales,
    search,
    shoppers,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        feeds,
        activity,
        dashboard,
        orders,
        sales,
        search,
        shoppers,
        coupons,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
