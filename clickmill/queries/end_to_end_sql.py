"""DuckDB reference SQL for the ``end_to_end`` queries."""

from clickmill.queries.shared_sql import (
    FEATURE_VALUE_COLUMNS,
    filter_accepted_events,
    feature_rows,
    first_per_key,
    kept,
    session_view,
)
from clickmill.queries.validation_sql import VALID_PAYLOADS

SESSION_VIEW_FROM_MESSAGES = session_view(kept(VALID_PAYLOADS, "message_id"))

OUTCOME_PER_MESSAGE = f"""
WITH payloads AS {VALID_PAYLOADS}
SELECT message_id, CASE
    WHEN message_id NOT IN (SELECT message_id FROM payloads) THEN 'invalid'
    WHEN message_id NOT IN (SELECT message_id FROM {filter_accepted_events("payloads")}) THEN 'rejected'
    WHEN message_id NOT IN (SELECT message_id FROM {kept("payloads", "message_id")}) THEN 'duplicate'
    ELSE 'fact' END AS outcome
FROM raw_messages"""

# activity_count is computed as if all messages arrived in a single batch, so it is an upper bound.
ONLINE_STORE_FROM_MESSAGES = f"""
SELECT user_id, product_id, message_id, event_timestamp, user_session, {FEATURE_VALUE_COLUMNS}
FROM {first_per_key(feature_rows(VALID_PAYLOADS), "user_id, product_id", "event_timestamp DESC, message_id DESC")}"""
