"""Scan raw trade documents with a schema inferred from the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Types that values are read as; all others, and mixtures, become JSON text.
_TYPES = {"BIGINT": "bigint", "BOOLEAN": "boolean", "DOUBLE": "double", "FLOAT": "double", "STRING": "string"}


def _common_type(found: set[str]) -> str:
    """The type for values of the given VARIANT types."""
    types = {"double" if t.startswith("DECIMAL") else _TYPES.get(t, "string") for t in found if t != "VOID"}
    if types == {"bigint", "double"}:
        return "double"
    return types.pop() if len(types) == 1 else "string"


def _infer_fields(documents: DataFrame) -> list[tuple[str, list[str], str]]:
    """Name, spellings and type of each field of the VARIANT column ``document``, in order of the names."""
    fields = documents.lateralJoin(documents.sparkSession.tvf.variant_explode(F.col("document").outer()))
    found: dict[str, list] = {}
    # One row for each spelling of a field name.
    for row in fields.groupBy("key").agg(F.schema_of_variant_agg("value").alias("type"), F.count("*").alias("n")).collect():
        found.setdefault(row["key"].lower(), []).append(row)
    out = []
    for _, rows in sorted(found.items()):
        rows.sort(key=lambda r: (-r["n"], r["key"]))
        out.append((rows[0]["key"], [r["key"] for r in rows], _common_type({r["type"] for r in rows})))
    return out


def _value(spelling: str, kind: str) -> Column:
    quote = "'" if '"' in spelling else '"'
    return F.try_variant_get("document", f"$[{quote}{spelling}{quote}]", kind)


def scan_documents(docs: DataFrame, column: str = "value", schema: StructType | None = None) -> DataFrame:
    """One row for each JSON document in a text column, with a column for each field.

    Without ``schema`` one pass over all documents finds the fields and their
    types.  Spellings of a name that differ in case share a column, which has
    the most frequent spelling.  Whole numbers, other numbers, booleans and text
    keep their kind; nested values and fields of mixed kinds become text.  An
    array gives a row for each element.  What isn't an object is kept in
    ``_corrupt_record``; null and blank documents are left out.
    """
    parsed = docs.select(F.col(column).cast("string").alias("text")).where(F.trim("text", F.lit(" \t\r\n")) != "").withColumn("parsed", F.try_parse_json("text"))
    is_kind = lambda c, kind: F.coalesce(F.schema_of_variant(c).startswith(kind), F.lit(False))
    elements = F.when(is_kind("parsed", "ARRAY"), F.col("parsed").cast("array<variant>")).otherwise(F.array("parsed"))
    rows = parsed.select("text", F.explode(elements).alias("document")).withColumn("is_object", is_kind("document", "OBJECT"))
    if schema is None:
        fields = _infer_fields(rows.where("is_object").select("document"))
    else:
        fields = [(f.name, [f.name], f.dataType.simpleString()) for f in schema.fields]
    values = [F.when(F.col("is_object"), F.coalesce(*[_value(s, kind) for s in spellings])).alias(name) for name, spellings, kind in fields]
    return rows.select(*values, F.when(~F.col("is_object"), F.col("text")).alias("_corrupt_record"))


def scan_trades(spark: SparkSession, path: str, *, format: str = "text", column: str = "value", options: Mapping[str, str] | None = None, schema: StructType | None = None) -> DataFrame:
    """Raw trade documents at ``path``: one JSON document a line, or one in ``column`` of each row for other formats."""
    return scan_documents(spark.read.format(format).options(**dict(options or {})).load(path), column, schema)
