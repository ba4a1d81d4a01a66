"""Trade-level operators: flatten, validate against storage, keep the latest per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.timekeys import event_time
from tradeflow.schemas import STORED_TRADE_SCHEMA, TRADE_COLUMNS, TRADE_JSON_FIELDS

INT32_MIN = -2147483648
INT32_MAX = 2147483647

REJECT_NULL_KEY = "null_key:timestamp"
REJECT_GROSSVALUE = "cast:grossvalue"
HISTORY_REJECTS = ("no_time", "no_symbol")


def flatten_trade(df: DataFrame, struct_col: str = "trade", keep: Sequence[str] = ()) -> DataFrame:
    """Flatten a parsed trade struct to ten columns named in lower case.

    ``keep`` lists other columns of ``df`` to carry in front (for example the
    message's partition and offset).
    """
    fields = [F.col(f"{struct_col}.{name}").alias(name.lower()) for name, _ in TRADE_JSON_FIELDS]
    return df.select(*[F.col(c) for c in keep], *fields)


def null_key_reason(timestamp: Column) -> Column:
    """``'null_key:timestamp'`` for rows without a key, else null."""
    return F.when(timestamp.isNull(), F.lit(REJECT_NULL_KEY))


def grossvalue_fits(grossvalue: Column) -> Column:
    """True when grossvalue fits the 32-bit storage type (null fits)."""
    return grossvalue.isNull() | grossvalue.between(INT32_MIN, INT32_MAX)


def conform(df: DataFrame, schema: T.StructType, key: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Fit rows to a storage schema and flag the rows that do not fit.

    Every column of ``schema`` is cast to its type with ``try_cast``; a value
    that is not null but does not survive the cast (an overflow, for
    instance) makes the column null.  ``reject_reason`` is
    ``'null_key:<column>'`` for the first key column that is null, otherwise
    ``'cast:<column>'`` for the first column (in schema order) whose value did
    not fit, otherwise null.  Other columns of ``df`` are kept as they are.
    """
    reason = None
    for k in key:
        cond = F.col(k).isNull()
        reason = F.when(cond, F.lit(f"null_key:{k}")) if reason is None else reason.when(cond, F.lit(f"null_key:{k}"))
    casts = {}
    for field in schema.fields:
        src = df.schema[field.name].dataType if field.name in df.columns else None
        if src is None or src == field.dataType:
            continue
        casted = F.col(field.name).try_cast(field.dataType)
        casts[field.name] = casted
        cond = F.col(field.name).isNotNull() & casted.isNull()
        reason = F.when(cond, F.lit(f"cast:{field.name}")) if reason is None else reason.when(cond, F.lit(f"cast:{field.name}"))
    out = df.withColumn("reject_reason", reason if reason is not None else F.lit(None).cast("string"))
    for name, casted in casts.items():
        out = out.withColumn(name, casted)
    return out


def with_reject_reason(df: DataFrame, narrow_grossvalue: bool = True) -> DataFrame:
    """Validate trades against the keyed table's types and key.

    Adds ``reject_reason``: ``'null_key:timestamp'`` when timestamp is null,
    otherwise ``'cast:grossvalue'`` when grossvalue does not fit 32 bits,
    otherwise null.  With ``narrow_grossvalue`` the grossvalue column is
    converted to a 32-bit int (null where it does not fit).
    """
    if narrow_grossvalue:
        return conform(df, STORED_TRADE_SCHEMA, key=("timestamp",))
    reason = F.when(F.col("timestamp").isNull(), F.lit(REJECT_NULL_KEY)).when(
        ~grossvalue_fits(F.col("grossvalue")), F.lit(REJECT_GROSSVALUE)
    )
    return df.withColumn("reject_reason", reason)


def latest_per_key(df: DataFrame, order_by: Sequence[str | Column], key: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Keep one row per key: the one that sorts last by ``order_by``.

    Ties in ``order_by`` are broken on the ten trade fields, so the choice is
    repeatable.  Planned as a shuffle on the key with a partial group limit
    before the exchange, so a hot key is cut down to one row per map task
    before it is shuffled.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tiebreak = [F.col(c) for c in TRADE_COLUMNS if c in df.columns and c not in key]
    w = Window.partitionBy(*key).orderBy(*[c.desc_nulls_last() for c in order + tiebreak])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def text_range(ts: Column, lo: str, hi: str) -> Column:
    """``lo <= ts < hi`` compared as plain text; null is never in range."""
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def trailing_range(df: DataFrame, lo: str, hi: str, ts: str = "timestamp") -> DataFrame:
    """Trades whose timestamp text lies in ``[lo, hi)``; the filter reaches the Parquet scan."""
    return df.filter(text_range(F.col(ts), lo, hi))


def with_uniform_time_and_symbol(log: DataFrame) -> DataFrame:
    """Add ``event_time``, strip and upper-case ``symbol``, and flag rows that lack either.

    ``reject_reason`` is ``'no_time'``, else ``'no_symbol'`` for a null or
    empty symbol, else null.  The symbol as written stays in ``raw_symbol``.
    """
    out = log.withColumn("event_time", event_time(F.col("timestamp"))).withColumn("raw_symbol", F.col("symbol")).withColumn("symbol", F.upper(F.trim("symbol")))
    no_symbol = F.col("symbol").isNull() | (F.col("symbol") == "")
    return out.withColumn("reject_reason", F.when(F.col("event_time").isNull(), HISTORY_REJECTS[0]).when(no_symbol, HISTORY_REJECTS[1]))


def trade_history(trades: DataFrame) -> DataFrame:
    """One row per distinct trade: event_time, symbol, the other eight fields, first_written_at and num_rows.

    Rows are the same trade when all ten values are equal, null equal to null.
    """
    same = ["event_time", "symbol", *[c for c in TRADE_COLUMNS if c not in ("timestamp", "symbol")]]
    return trades.groupBy(*same).agg(F.min("written_at").alias("first_written_at"), F.count("*").alias("num_rows"))
