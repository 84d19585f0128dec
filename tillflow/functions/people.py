"""Buyer attributes for reports: masked phone number, age, age band and gender label."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.times import parse_date, trunc_div

# Dashboard display labels for age bands (ordered youngest first) and genders.
AGE_BAND_LABELS = {
    "under_20": "20岁以下",
    "20_to_29": "20-30岁",
    "30_and_over": "30岁以上",
}
MALE_LABEL = "男"
FEMALE_LABEL = "女"


def mask_phone(number: Column) -> Column:
    """Mask the fourth through seventh characters with '****'."""
    return F.overlay(number, F.lit("****"), 4, 4)


def age_on(birthday: Column, as_of_date: date) -> Column:
    """Return the age in 365-day years, truncated toward zero; null if ``birthday`` is not a valid date string."""
    return trunc_div(F.datediff(F.lit(as_of_date), parse_date(birthday)), 365).cast(
        "int"
    )


def age_band(age: Column) -> Column:
    """Map an age to its key in ``AGE_BAND_LABELS``; null if the age is null."""
    under_20, twenties, thirty_plus = AGE_BAND_LABELS
    return (
        F.when(age < 20, under_20).when(age < 30, twenties).when(age >= 30, thirty_plus)
    )


def gender_label(gender: Column) -> Column:
    """Map a gender code to its dashboard label: male for 'M' and female for any other non-null code."""
    return F.when(gender == "M", MALE_LABEL).when(gender.isNotNull(), FEMALE_LABEL)
