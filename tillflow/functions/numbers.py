"""Column expressions for amounts, quantities and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.times import trunc_div
from tillflow.schemas import AMOUNT_TYPE, TOTAL_TYPE


def parse_amount(text: Column) -> Column:
    """Parse a string such as '-35.5' as a decimal (up to 12 integer and 2 fractional digits); null if invalid."""
    return F.when(
        text.rlike(r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"), text.try_cast(AMOUNT_TYPE)
    )


def parse_quantity(text: Column) -> Column:
    """Parse a string of 1 to 6 ASCII digits as an integer; null if invalid."""
    return F.when(text.rlike(r"\A[0-9]{1,6}\z"), text.try_cast("int"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def cast_money_total(value: Column | str) -> Column:
    """Cast a monetary total to the type used in reports, replacing null with 0."""
    return coalesce_zero(value).cast(TOTAL_TYPE)


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to one decimal place; 0.0 if ``total`` is 0."""
    return F.when(
        total > 0, trunc_div(count * 2000 + total, total * 2) / 10.0
    ).otherwise(0.0)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change between two decimals; null if ``previous`` is 0.

    Rounds half away from zero to two decimal places. The quotient is first truncated to three places,
    because decimal division also rounds, and double rounding could push up a value just below the midpoint.
    """
    scaled = (current - previous) * 100_000
    thousandths = F.try_divide(scaled - F.try_mod(scaled, previous), previous)
    return F.round(thousandths / 1000, 2).cast("double")
