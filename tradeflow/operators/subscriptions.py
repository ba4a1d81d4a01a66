"""Subscription configs: which symbols each config subscribes to, and filtering by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.joins import join_small

CONFIG_INVALID_JSON = "invalid_json"
CONFIG_NO_CURRENCIES = "no_currencies"
CONFIG_NOT_A_LIST = "currencies_not_a_list"


def config_status(configs: DataFrame) -> DataFrame:
    """Check each config body: ``config_id, name, symbols, problem``.

    ``symbols`` is the array of string elements under the top-level key
    ``currencies``, kept exactly as written (case, spaces), or null.
    ``problem`` flags configs that are not valid JSON, lack ``currencies`` or
    hold anything but an array there; it is null for usable configs (an empty
    list is usable and subscribes to nothing).
    """
    v = F.try_parse_json(F.col("body"))
    cur = F.try_variant_get(v, "$.currencies", "variant")
    arr = F.try_variant_get(v, "$.currencies", "array<variant>")
    strings = F.transform(
        F.filter(arr, lambda e: F.schema_of_variant(e) == "STRING"),
        lambda e: F.variant_get(e, "$", "string"),
    )
    problem = (
        F.when(v.isNull(), F.lit(CONFIG_INVALID_JSON))
        .when(cur.isNull(), F.lit(CONFIG_NO_CURRENCIES))
        .when(arr.isNull(), F.lit(CONFIG_NOT_A_LIST))
    )
    return configs.select("config_id", "name", F.when(problem.isNull(), strings).alias("symbols"), problem.alias("problem"))


def subscription_symbols(configs: DataFrame) -> DataFrame:
    """One row per config and distinct subscribed symbol: ``config_id, symbol``.

    Configs that are invalid or subscribe to nothing give no row; a symbol
    listed twice in one config gives one row.  The distinct runs within each
    config's array, so no shuffle is needed.
    """
    status = config_status(configs)
    return status.select("config_id", F.explode(F.array_distinct("symbols")).alias("symbol"))


def symbols_of(configs: DataFrame, config_id: int) -> DataFrame:
    """Subscribed symbols of one config: a one-column DataFrame ``symbol``."""
    return subscription_symbols(configs.filter(F.col("config_id") == F.lit(config_id))).select("symbol")


def filter_symbols(df: DataFrame, symbols: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Rows of ``df`` whose symbol equals one of ``symbols`` exactly (null never matches).

    A left-semi join against the size-checked lookup table; an empty symbol set
    keeps no row.
    """
    lookup = symbols.select(F.col("symbol").alias("_sub_symbol"))
    return join_small(df, lookup, df[symbol_col] == lookup["_sub_symbol"], "left_semi")
