"""Row-level business rules for event fields."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    nanvl,
    replace,
    sha2,
    split,
    trim,
    when,
)

from clickmill.schemas import CATEGORY_LEVELS_SCHEMA, EVENT_DEDUP_KEYS, MONEY

# Fields required by the warehouse, in validation order, mapped to the placeholder value treated as missing.
REQUIRED_FIELDS = {"event_time": "", "event_type": "", "product_id": 0, "user_id": 0}

# Exclusive upper bound of each price tier. All other prices, including null, fall in the top tier.
PRICE_TIER_BOUNDS = {"low": 50, "medium": 250, "high": 1000}
TOP_PRICE_TIER = "luxury"
PRICE_TIERS = (*PRICE_TIER_BOUNDS, TOP_PRICE_TIER)


def has_required_fields() -> Column:
    """Check that no required field is null or a placeholder. Supports Parquet predicate pushdown."""
    conditions = (
        col(name).isNotNull() & (col(name) != placeholder)
        for name, placeholder in REQUIRED_FIELDS.items()
    )
    return reduce(and_, conditions)


def first_missing_field() -> Column:
    """Return the name of the first required field that is null or a placeholder, or null if all are set."""
    return coalesce(
        *(
            when(isnull(name) | (col(name) == placeholder), name)
            for name, placeholder in REQUIRED_FIELDS.items()
        )
    )


def record_hash() -> Column:
    """Return the SHA-256 hash of ``product_id|event_time|user_id``, with nulls encoded as ``None``."""
    parts = (
        coalesce(col(name).cast("string"), lit("None")) for name in EVENT_DEDUP_KEYS
    )
    return sha2(concat_ws("|", *parts), 256)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every other value."""
    return nanvl(number, lit(None))


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and infinities with null, since JSON and many databases do not support them."""
    return when(F.abs(number) < float("inf"), number)


def round_to_cents(price: Column) -> Column:
    """Round a price half up to cents, returning null if it is missing or overflows the warehouse's decimal type."""
    return price.try_cast(MONEY)


def price_tier(price: Column) -> Column:
    """Return the tier name for a price."""
    return coalesce(
        *(when(price < bound, tier) for tier, bound in PRICE_TIER_BOUNDS.items()),
        lit(TOP_PRICE_TIER)
    )


def split_category_levels(category_code: Column | str) -> dict[str, Column]:
    """Return the first three dot-separated levels of a category code, keyed by column name. Missing levels are null."""
    levels = split(category_code, r"\.")
    return {
        name: get(levels, index)
        for index, name in enumerate(CATEGORY_LEVELS_SCHEMA.names)
    }


def split_category_features(category_code: Column | str) -> dict[str, Column]:
    """Split a category code at its first dot into two features, keyed by column name.

    Some clients send the literal string ``null`` for an unknown level, so it is stripped first.
    """
    parts = split(replace(category_code, lit("null")), r"\.", 2)
    return {
        "category_code_level1": get(parts, 0),
        "category_code_level2": get(parts, 1),
    }


def purchase_label(event_type: Column) -> Column:
    """Return 1 for a purchase event (case-insensitive) and 0 otherwise."""
    return when(event_type.rlike(r"(?i)\Apurchase\z"), 1).otherwise(0)


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains any character other than a space."""
    return trim(text) != ""
