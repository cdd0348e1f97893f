"""The record model shared by all jobs: column groups, schemas and well-known names."""

from collections.abc import Sequence

# A position uniquely identifies a record within a topic. Rows with the same position are duplicates.
POSITION = ("partition_id", "record_offset")
# The same columns ordered for joins and sorts, which are fastest when the leading key has high cardinality.
POSITION_KEY = ("record_offset", "partition_id")
ARRIVAL_ORDER = ("arrived_at", *POSITION)
# Optional columns that distinguish rows with the same position: the topic, and the element's location within
# an exploded record. Any projection upstream of a job must preserve them.
EXTRA_IDENTITY_COLUMNS = ("topic", "element_path")
KEY_AND_VALUE = ("record_key", "record_value")
RECORD_COLUMNS = (*POSITION, "created_at", "arrived_at", *KEY_AND_VALUE, "headers")
# Column metadata key that marks ``arrived_at`` as a per-fetch timestamp, which cannot order records within a fetch.
PER_FETCH = "per_fetch"

HEADERS_TYPE = "array<struct<header_key: string, header_value: binary>>"
RECORD_SCHEMA = (
    "partition_id bigint, record_offset bigint, created_at timestamp, arrived_at timestamp, "
    f"record_key string, record_value string, headers {HEADERS_TYPE}"
)

# Topic, header and payload field names shared by producers and consumers.
INPUT_TOPIC = "test"
SUCCESS_TOPIC = "success"
DEAD_LETTER_TOPIC = "myErrorTopic"
CAUSE_HEADER = "exception cause"
CATEGORY_FIELD = "category"
MESSAGE_FIELD = "value"
ORIGINAL_KEY_FIELD = "origKey"
COUNTER_FIELD = "counter"


def get_extra_identity_columns(columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that identifies a record in combination with its position."""
    return [name for name in EXTRA_IDENTITY_COLUMNS if name in columns]
