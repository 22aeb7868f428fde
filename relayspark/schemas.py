"""Declared schemas of the replicator's tables.

Strings are kept as the source database hands them over: flags, dates and
codes stay text, and only derived values get richer types.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _strings(*names):
    return [StructField(n, StringType()) for n in names]


# The change record: a local row id, the change id's origin and twelve text columns.
CHANGE_QUEUE = StructType(
    [StructField("seq", LongType()), StructField("origin", StringType())]
    + _strings(
        "tran_date", "tran_time", "source", "destination", "db_name", "row_key",
        "op", "statement", "target_range", "created_at", "trigger_name", "error",
    )
)

# Columns a change carries between nodes: everything except seq and error.
FORWARDED_COLUMNS = [
    "tran_date", "tran_time", "source", "destination", "db_name", "row_key",
    "op", "statement", "target_range", "created_at", "trigger_name",
]

QUEUE_COLUMNS = [f.name for f in CHANGE_QUEUE.fields]

DELIVERED_IDS = StructType(
    _strings("destination", "origin")
    + [StructField("seq", LongType()), StructField("delivered_at", TimestampNTZType())]
)

MEMBER_ROWS = StructType(
    _strings("destination", "db_name", "row_key", "name", "grade")
    + [StructField("balance", MONEY), StructField("points", LongType())]
    + _strings("phone", "email", "note")
    + [StructField("updated_at", TimestampNTZType())]
)

MEMBER_KEY = ["destination", "db_name", "row_key"]

# Member columns a change may assign, with the type each literal converts to.
MEMBER_VALUE_TYPES = {
    "name": "string",
    "grade": "string",
    "balance": "decimal(12,2)",
    "points": "bigint",
    "phone": "string",
    "email": "string",
    "note": "string",
}
MEMBER_VALUE_COLUMNS = list(MEMBER_VALUE_TYPES)

PAYMENT_ROWS = StructType(
    _strings("destination", "db_name", "slip_no", "line", "member_id")
    + [StructField("amount", MONEY)]
    + _strings("method", "memo")
)

PAYMENT_KEY = ["destination", "db_name", "slip_no", "line"]
PAYMENT_VALUE_TYPES = {"member_id": "string", "amount": "decimal(12,2)", "method": "string", "memo": "string"}

AUDIT_COLUMNS = ["stock_date", "updated_by", "updated_date", "updated_time"]

CATALOG_PRODUCT = StructType(
    _strings("code", "type", "status")
    + [StructField("sale_price", MONEY), StructField("on_hand", MONEY)]
    + _strings(*AUDIT_COLUMNS)
)

CATALOG_PROMOTION = StructType(
    _strings("code", "status") + [StructField("on_hand", MONEY)] + _strings(*AUDIT_COLUMNS)
)

INVENTORY_ITEM = StructType(
    [StructField("item_no", StringType()), StructField("price", MONEY),
     StructField("description", StringType())]
)

WAREHOUSE_STOCK = StructType(
    [StructField("item_no", StringType()), StructField("warehouse", LongType()),
     StructField("on_hand", MONEY)]
)

RUN_LOG = StructType(
    _strings("processor", "node")
    + [StructField("pass_id", LongType()), StructField("ts", TimestampNTZType())]
    + _strings("message")
    + [StructField("failed", BooleanType())]
)

SYNC_NODES = StructType(
    _strings("code", "name", "hostname", "role", "active",
             "db_host", "db_port", "db_user", "db_password", "db_name")
    + [StructField("reachable", BooleanType())]
)

CONNECTION_FIELDS = ["db_host", "db_port", "db_user", "db_password", "db_name"]

NODE_CLAIMS = StructType(
    [StructField("claim_id", LongType())]
    + _strings("profile", "role", "hostname", "code", "upstream_hostname", "upstream_code")
)

NODE_OUTAGES = StructType(
    _strings("code") + [StructField("down_from", TimestampNTZType()), StructField("up_at", TimestampNTZType())]
)

HOP_DELIVERIES = StructType(
    _strings("sender", "receiver", "origin")
    + [StructField("seq", LongType()), StructField("delivered_at", TimestampNTZType())]
)

TABLES = {
    "change_queue": CHANGE_QUEUE,
    "delivered_ids": DELIVERED_IDS,
    "member_rows": MEMBER_ROWS,
    "catalog_product": CATALOG_PRODUCT,
    "catalog_promotion": CATALOG_PROMOTION,
    "inventory_item": INVENTORY_ITEM,
    "warehouse_stock": WAREHOUSE_STOCK,
    "run_log": RUN_LOG,
    "sync_nodes": SYNC_NODES,
    "node_claims": NODE_CLAIMS,
    "node_outages": NODE_OUTAGES,
    "hop_deliveries": HOP_DELIVERIES,
    "member_snapshot": MEMBER_ROWS,
    "payment_rows": PAYMENT_ROWS,
    "payment_queue": CHANGE_QUEUE,
}

# Order in which a destination replays its changes; ties in time go by change id.
REPLAY_ORDER = ["tran_date", "tran_time", "origin", "seq"]
