"""Topic messages to typed trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.json import decode_value, parse_trade
from tradeflow.operators.trades import flatten_trade, null_key_reason


def parse_messages(messages: DataFrame, keep: Sequence[str] = ("partition", "offset"), value: str = "value", decode: bool = True) -> DataFrame:
    """Parse each message value into the ten trade columns and flag rows without a key.

    One output row per message, repeats kept: the ``keep`` columns, the ten
    trade fields in lower case and ``reject_reason`` (``'null_key:timestamp'``
    when the timestamp is null).  Works on batch and streaming DataFrames and
    stays a narrow, code-generated projection.
    """
    text = decode_value(F.col(value)) if decode else F.col(value)
    parsed = messages.select(*[F.col(c) for c in keep], parse_trade(text).alias("trade"))
    flat = flatten_trade(parsed, "trade", keep=keep)
    return flat.withColumn("reject_reason", null_key_reason(F.col("timestamp")))
