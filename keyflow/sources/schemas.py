"""Declared schemas of the tables keyflow jobs read.

Jobs read with these schemas instead of trusting whatever a file claims, so a
column whose type drifts fails at read time rather than deep inside a job.
"""

from pyspark.sql import types as T

INTERACTION_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("props", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

_ITEM_STATE = [
    T.StructField("sku", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
]

CATALOG = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + _ITEM_STATE
    + [T.StructField("created_at", T.TimestampNTZType()), T.StructField("is_active", T.BooleanType())]
)

CATALOG_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
    + _ITEM_STATE
    + [T.StructField("is_active", T.BooleanType())]
)

MEMBERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("joined_at", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
])

RATINGS = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("rated_at", T.TimestampNTZType()),
    T.StructField("review", T.StringType()),
])

ACTION_WEIGHTS = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("weight", T.LongType()),
    T.StructField("note", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

BY_NAME = {
    "interaction_log": INTERACTION_LOG,
    "log_lines": LOG_LINES,
    "catalog": CATALOG,
    "catalog_changes": CATALOG_CHANGES,
    "members": MEMBERS,
    "ratings": RATINGS,
    "action_weights": ACTION_WEIGHTS,
    "events": EVENTS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "documents": DOCUMENTS,
}
