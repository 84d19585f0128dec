"""Event action types and predicates. Action names are matched exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ``evid`` values that the jobs handle.
VIEW_ITEM = "clickItem"
CLAIM_COUPON = "coupon"
ADD_TO_CART = "addCart"

# Report metric name -> ``evid`` of the item action it counts.
ITEM_ACTIONS = {
    "views": VIEW_ITEM,
    "favors": "addFavor",
    "carts": ADD_TO_CART,
    "coupons": CLAIM_COUPON,
    "comments": "addComment",
}


def is_view() -> Column:
    """Return whether the event is an item view."""
    return F.col("evid") == VIEW_ITEM


def is_cart_addition() -> Column:
    """Return whether the event is an add-to-cart action."""
    return F.col("evid") == ADD_TO_CART


def is_claim() -> Column:
    """Return whether the event is a coupon claim."""
    return F.col("evid") == CLAIM_COUPON


def is_account_claim() -> Column:
    """Return whether the event is a coupon claim by a logged-in account."""
    return is_claim() & F.col("uid").isNotNull()


def when_claim(column: str) -> Column:
    """Return the column's value for coupon claims and null for other events."""
    return F.when(is_claim(), F.col(column))
