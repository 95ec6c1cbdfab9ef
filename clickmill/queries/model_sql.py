"""DuckDB reference SQL for the encoding queries in ``model``."""

from clickmill.queries.features_sql import LATEST_FEATURES_PER_REQUEST

_CATEGORICAL = (
    "brand",
    "event_weekday",
    "category_code_level1",
    "category_code_level2",
)


def _category_codes_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS category_value,
        (row_number() OVER (ORDER BY {name}) - 1)::INT AS code
        FROM (SELECT DISTINCT {name} FROM feature_history WHERE {name} IS NOT NULL)"""


def _encode_category_sql(name: str) -> str:
    return f"coalesce((SELECT code FROM ({_category_codes_sql(name)}) WHERE category_value = given.{name}::VARCHAR), -1) AS {name}"


_MODEL_INPUTS = f"""{_encode_category_sql("brand")}, coalesce(price, 0) AS price, {_encode_category_sql("event_weekday")},
    {_encode_category_sql("category_code_level1")}, {_encode_category_sql("category_code_level2")},
    coalesce(activity_count, 0) AS activity_count"""

CATEGORY_CODES = " UNION ALL ".join(map(_category_codes_sql, _CATEGORICAL))

ENCODED_HISTORY = (
    f"SELECT feature_seq, {_MODEL_INPUTS}, is_purchased FROM feature_history AS given"
)

ENCODED_REQUESTS = (
    f"SELECT request_id, {_MODEL_INPUTS} FROM ({LATEST_FEATURES_PER_REQUEST}) AS given"
)
