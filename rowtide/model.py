"""Schemas and constants for the source shop database and its change data capture (CDC) messages."""

DATABASE = "mydatabase"
DB_SCHEMA = "public"
LOCAL_ZONE = "Europe/Warsaw"

# The captured tables, parent tables first. Each has a serial ``id`` as its primary key.
ROW_SCHEMAS = {
    "customers": "id bigint, name string, email string",
    "products": "id bigint, name string, price decimal(10,2)",
    "orders": "id bigint, customer_id bigint, product_id bigint, quantity int",
}
TABLES = tuple(ROW_SCHEMAS)
ORDER_FIELDS = ("customer_id", "product_id", "quantity")
ORDER_FOREIGN_KEYS = {"customer_id": "customers", "product_id": "products"}

# The union of columns across all captured tables and schema versions, for results that combine them.
UNIFIED_ROW_SCHEMA = (
    "id bigint, name string, email string, phone string, price decimal(10,2), "
    "customer_id bigint, product_id bigint, quantity int"
)

# CDC operation codes, as stored in the ``op`` column.
SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"
TRUNCATE = "t"

# Change log metadata that precedes the row data: ``seq`` is the arrival order, ``lsn`` orders a row's changes.
CHANGE_HEADER_SCHEMA = "seq bigint, lsn bigint, tx_id bigint, op string, commit_ts timestamp, captured_ts timestamp"

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, partition_no int, msg_offset bigint, "
    "msg_ts timestamp, ts_type int, topic string"
)
PARTITION_COLUMNS = ("topic", "partition_no")
POSITION_COLUMNS = ("partition_no", "msg_offset")


def topic_name(table: str, database: str = DATABASE, db_schema: str = DB_SCHEMA) -> str:
    """Return the CDC topic name for a table."""
    return f"{database}.{db_schema}.{table}"


TOPICS = tuple(topic_name(table) for table in TABLES)
