"""JSON functions for feed frames, topic messages and trades.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.schemas import TRADE_JSON_FIELDS

_END = "end of text"


def decode_value(value: Column) -> Column:
    """Message bytes to text, decoded as UTF-8; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _closed(text: Column, end: str) -> Column:
    """``text`` as the first of two array elements, so that anything before or after one JSON value shows."""
    return F.concat(F.lit("["), text, F.lit(f",{end}]"))


def parse_trade(text: Column) -> Column:
    """JSON text to the typed ten-field trade struct.

    Keys match exactly (case-sensitive) and unknown keys are ignored.  A field
    whose value has the wrong kind or range (a quoted or fractional size, a
    size beyond 32 bits, a number as symbol) becomes null on its own.  Null
    text and text that is not exactly one JSON object (malformed, cut short,
    followed by other text, a top-level array) give a null struct, so all ten
    fields read as null.
    """
    raw = T.StructType([T.StructField(n, T.VariantType() if isinstance(t, T.StringType) else t) for n, t in TRADE_JSON_FIELDS])
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(_closed(text, f'{{"timestamp":"{_END}"}}'), T.ArrayType(raw), strict)

    def string(v: Column) -> Column:
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))

    def typed(pair: Column) -> Column:
        trade = F.get(pair, F.lit(0))
        return F.struct(*[(string(trade[n]) if isinstance(t, T.StringType) else trade[n]).alias(n) for n, t in TRADE_JSON_FIELDS])

    # Passing the parsed value through an array lets the lambdas use it many times for one parse.
    whole = F.filter(F.array(parsed), lambda pair: (F.size(pair) == 2) & (string(F.get(pair, F.lit(1))["timestamp"]) == _END))
    return F.get(F.transform(whole, typed), F.lit(0))


def encode_trade(trade: Column) -> Column:
    """Serialise a trade struct as a JSON object, writing null fields as JSON null."""
    return F.to_json(trade, {"ignoreNullFields": "false"})


def trade_struct_from_columns(prefix: str = "") -> Column:
    """Struct with the feed's camel-case keys built from flat lower-case columns."""
    return F.struct(*[F.col(prefix + name.lower()).alias(name) for name, _ in TRADE_JSON_FIELDS])


def parse_json_text(text: Column) -> Column:
    """Text that is exactly one JSON value, parsed into a VARIANT; null for any other text.

    White space around the value is fine.  Of a key repeated in one object the
    last value counts, given the session settings of ``tradeflow.session``.
    """
    pairs = F.array(F.try_variant_get(F.try_parse_json(_closed(text, f'"{_END}"')), "$", "array<variant>"))
    whole = F.filter(pairs, lambda pair: (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == _END))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parse_frame(frame: Column) -> Column:
    """Frame text parsed once into a VARIANT; null for null text and text that is not exactly one JSON value.

    Project it into a column and pass that column to the ``*_of`` functions
    below, so each frame is parsed a single time however many facts are read
    from it.
    """
    return parse_json_text(frame)


def is_object_of(v: Column) -> Column:
    """True when a parsed value is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def has_data_key_of(v: Column) -> Column:
    """For a parsed frame: true when it is an object with a top-level ``data`` key, whatever its value.

    A path lookup only finds ``data`` in an object, so no separate type test
    (which would walk the whole frame) is needed; a JSON null value is a
    variant null, not a missing one.
    """
    return F.try_variant_get(v, "$.data", "variant").isNotNull()


def data_array_of(v: Column) -> Column:
    """For a parsed frame: its ``data`` array as ``array<variant>``, null unless ``data`` is an array."""
    return F.try_variant_get(v, "$.data", "array<variant>")


def data_entry_count_of(v: Column) -> Column:
    """For a parsed frame: number of ``data`` elements, 0 when ``data`` is not an array, null without ``data``."""
    arr = data_array_of(v)
    n = F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))
    return F.when(has_data_key_of(v), n.cast("int"))


def has_data_key(frame: Column) -> Column:
    """True when the frame text is a JSON object with a top-level ``data`` key.

    Null, malformed or cut-short text and non-object JSON give false.  The key
    counts even when its value is null, an object or an empty array.
    """
    return has_data_key_of(parse_frame(frame))


def data_entries(frame: Column) -> Column:
    """The elements of a frame's top-level ``data`` array, each as JSON text.

    Every field of every element is kept, unknown ones included.  Frames
    without such an array (null, malformed, no ``data`` key, or ``data`` that
    is null, an object or a scalar) give null, so exploding them yields no
    row; an empty array gives an empty array.
    """
    return F.transform(data_array_of(parse_frame(frame)), lambda e: F.to_json(e))


def data_entry_count(frame: Column) -> Column:
    """Number of elements of the frame's ``data`` array; 0 when ``data`` is not an array.

    Null for frames that carry no ``data`` key at all.
    """
    return data_entry_count_of(parse_frame(frame))


def json_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as an array of ``(field, kind)``; null for text that isn't exactly one object.

    Kinds are string, integer (written without fraction or exponent), decimal,
    boolean, object, array and null.  A field repeated in an object appears
    once for each kind.  Needs no schema, so unknown fields show as well.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Variants tell the kind of a value, texts how a number was written; maps keep repeated keys, in the order of the text.
    parsed = F.arrays_zip(*(F.from_json(_closed(text, "{}"), f"array<map<string,{t}>>", strict).alias(t) for t in ("variant", "string")))

    def kind(value: Column, written: Column) -> Column:
        found = F.schema_of_variant(value)
        return (
            F.when(value.isNull() | (found == "VOID"), "null")
            .when(found == "STRING", "string")
            .when(found == "BOOLEAN", "boolean")
            .when(found.startswith("OBJECT"), "object")
            .when(found.startswith("ARRAY"), "array")
            .when(written.rlike("^-?[0-9]+$"), "integer")
            .otherwise("decimal")
        )

    def fields(pair: Column) -> Column:
        values = F.map_entries(pair["variant"])
        return F.array_distinct(F.zip_with(values, F.map_entries(pair["string"]), lambda v, s: F.struct(v["key"].alias("field"), kind(v["value"], s["value"]).alias("kind"))))

    return F.get(F.transform(F.filter(F.array(parsed), lambda p: F.size(p) == 2), lambda p: fields(F.get(p, F.lit(0)))), F.lit(0))


def data_entry_texts(frame: Column) -> Column:
    """The objects in a frame's ``data`` array as they were written, repeated keys and number formats kept."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    written = F.get(F.from_json(_closed(frame, "{}"), "array<struct<data:array<string>>>", strict), F.lit(0))["data"]
    pairs = F.arrays_zip(written.alias("text"), data_array_of(parse_frame(frame)).alias("value"))
    # A string that holds the text of an object isn't one.
    return F.transform(F.filter(pairs, lambda p: F.schema_of_variant(p["value"]).startswith("OBJECT")), lambda p: p["text"])
