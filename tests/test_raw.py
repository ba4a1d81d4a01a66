"""Schema inference over raw documents made up for the tests."""

from pyspark.sql.types import StructType

from tradeflow.sources.raw import scan_documents, scan_trades

DOCS = [
    '{"grossValue": 5, "size": 1, "price": 1, "note": "a", "odd key\'s": true}',
    '{"grossvalue": 3000000000, "size": "2", "price": 1.5, "nested": {"a": [1]}}',
    '{"grossValue": 7,\n "size": null, "GROSSVALUE": 8}',
    '[{"grossValue": 9}, 4]',
    "[]", "not json", "5", "", " \n", None,
]


def test_inferred_fields(spark):
    before = dict(spark.conf.getAll)
    df = scan_documents(spark.createDataFrame([(d,) for d in DOCS], "value string"))
    assert dict(df.dtypes) == {"grossValue": "bigint", "nested": "string", "note": "string", "odd key's": "boolean", "price": "double", "size": "string", "_corrupt_record": "string"}
    rows = [r.asDict() for r in df.collect()]
    assert dict(spark.conf.getAll) == before
    assert sorted(r["grossValue"] for r in rows if r["grossValue"] is not None) == [5, 7, 9, 3000000000]
    assert [r["size"] for r in rows[:3]] == ["1", "2", None] and [r["price"] for r in rows[:3]] == [1.0, 1.5, None]
    assert rows[1]["nested"] == '{"a":[1]}' and rows[0]["odd key's"] is True
    assert [r["_corrupt_record"] for r in rows if r["_corrupt_record"]] == ['[{"grossValue": 9}, 4]', "not json", "5"]


def test_lines_and_rows(spark, scratch):
    spark.createDataFrame([(DOCS[0],), (DOCS[1],)], "value string").write.text(scratch + "/lines")
    assert scan_trades(spark, scratch + "/lines").count() == 2
    spark.createDataFrame([(DOCS[0],)], "doc string").write.parquet(scratch + "/rows")
    assert scan_trades(spark, scratch + "/rows", format="parquet", column="doc").first()["grossValue"] == 5
    declared = scan_trades(spark, scratch + "/lines", schema=StructType.fromDDL("size int, absent string"))
    assert sorted(map(tuple, declared.collect())) == [(1, None, None), (2, None, None)]


def test_no_documents(spark):
    assert scan_documents(spark.createDataFrame([], "value string")).columns == ["_corrupt_record"]
