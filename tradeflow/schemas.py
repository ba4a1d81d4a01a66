"""Schemas of every record the pipeline reads or writes."""

from pyspark.sql import types as T

# Trade fields as the exchange sends them (JSON keys, camel case) and the
# Spark type each one is parsed to.
TRADE_JSON_FIELDS = [
    ("timestamp", T.StringType()),
    ("symbol", T.StringType()),
    ("side", T.StringType()),
    ("size", T.IntegerType()),
    ("price", T.FloatType()),
    ("tickDirection", T.StringType()),
    ("grossValue", T.LongType()),
    ("homeNotional", T.FloatType()),
    ("foreignNotional", T.FloatType()),
    ("trdType", T.StringType()),
]

# Column names of a flattened trade: the JSON keys in lower case.
TRADE_COLUMNS = [n.lower() for n, _ in TRADE_JSON_FIELDS]

TRADE_SCHEMA = T.StructType([T.StructField(n.lower(), t, True) for n, t in TRADE_JSON_FIELDS])

# The keyed trade table stores grossvalue as a 32-bit integer.
STORED_TRADE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.IntegerType() if f.name == "grossvalue" else f.dataType, True)
        for f in TRADE_SCHEMA.fields
    ]
)

TRADE_LOG_SCHEMA = T.StructType(TRADE_SCHEMA.fields + [T.StructField("written_at", T.TimestampType(), True)])

# Broker message columns (the shape of a Kafka source).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType(), True),
        T.StructField("conn_id", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("hour", T.StringType(), True),
        T.StructField("num_transactions", T.LongType(), True),
        T.StructField("total_volume", T.LongType(), True),
    ]
)

ROLLUP_DOC_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType(), True)] + ROLLUP_SCHEMA.fields)

CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

WINDOW_ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("num_transactions", T.LongType(), True),
        T.StructField("total_volume", T.LongType(), True),
    ]
)

# Declared schema of each input table, by table name.
TABLE_SCHEMAS = {
    "trade_log": TRADE_LOG_SCHEMA,
    "trade_messages": MESSAGE_SCHEMA,
    "feed_frames": FRAME_SCHEMA,
    "stored_trades": STORED_TRADE_SCHEMA,
    "hour_rollups": ROLLUP_DOC_SCHEMA,
    "sub_configs": CONFIG_SCHEMA,
}
