"""Feature encoding shared by training and serving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from clickmill.functions.events import nan_to_null
from clickmill.operators.keyed import fits_broadcast, lookup_join
from clickmill.operators.running import running_sum
from clickmill.runtime import materialize
from clickmill.schemas import INT, STRING, record

# Model features in input order, the categorical subset, and the label column.
FEATURES = (
    "brand",
    "price",
    "event_weekday",
    "category_code_level1",
    "category_code_level2",
    "activity_count",
)
CATEGORICAL_FEATURES = (
    "brand",
    "event_weekday",
    "category_code_level1",
    "category_code_level2",
)
LABEL_COLUMN = "is_purchased"

UNKNOWN_CODE = -1
TEST_FRACTION = 0.3

CATEGORY_MAPPING_SCHEMA = record(column_name=STRING, category_value=STRING, code=INT)


def build_category_mappings(df: DataFrame) -> DataFrame:
    """Assign zero-based codes to the distinct non-null values of each categorical feature, in ascending order.

    Values are stored as strings. Weekdays are single digits, so their string order matches their numeric order.
    """
    string_df = df.select(*(col(name).cast("string") for name in CATEGORICAL_FEATURES))
    categories = materialize(
        string_df.unpivot(
            [], list(CATEGORICAL_FEATURES), "column_name", "category_value"
        )
        .dropna()
        .distinct()
    )
    ranked_df = running_sum(
        categories, "code", lit(1), order=["category_value"], keys=["column_name"]
    )
    return ranked_df.withColumn("code", (col("code") - 1).cast("int"))


def encode(df: DataFrame, mappings: DataFrame, id_column: str) -> DataFrame:
    """Ordinal-encode the categorical features and fill missing numeric values with 0.

    Null and unseen categories are encoded as -1. ``mappings`` is read once per feature, so it should be
    materialized. It is only broadcast if it is small enough.
    """
    df = string_df = df.withColumns(
        {name: col(name).cast("string") for name in CATEGORICAL_FEATURES}
    )
    for name in CATEGORICAL_FEATURES:
        lookup_df = mappings.filter(col("column_name") == name).select(
            col("category_value").alias(name), col("code").alias("_code")
        )
        if not fits_broadcast(lookup_df):
            # Materialize separately so a low-cardinality lookup can be broadcast even if another feature's is large.
            lookup_df = materialize(lookup_df)
        joined_df = lookup_join(
            df, lookup_df, [name], spread_by=id_column, counted=string_df
        )
        df = joined_df.withColumn(name, coalesce("_code", lit(UNKNOWN_CODE))).drop(
            "_code"
        )
    return df.withColumns(
        {
            "price": coalesce(nan_to_null(col("price").try_cast("double")), lit(0.0)),
            "activity_count": coalesce(col("activity_count").try_cast("long"), lit(0)),
        }
    )


def unknown_values() -> Column:
    """Count the categorical features in an encoded row that were null or unseen."""
    return sum((col(name) == UNKNOWN_CODE).cast("int") for name in CATEGORICAL_FEATURES)


def assign_train_test_split(
    seed: int = 0, test_fraction: float = TEST_FRACTION
) -> Column:
    """Assign ``train`` or ``test`` by session hash, so all rows of a session always get the same split."""
    num_buckets = 1 << 32
    hash_fraction = (
        pmod(xxhash64(lit(seed), "user_session"), lit(num_buckets)) / num_buckets
    )
    return when(hash_fraction < test_fraction, "test").otherwise("train")
