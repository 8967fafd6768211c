"""Trial signatures and parameter text."""

from pyspark.sql import functions as F

from kestrel.plans.trials import canonical_params, signature_params, value_text, param_entries


def test_signature_ignores_order_space_and_number_form(spark):
    df = spark.createDataFrame([('{"C": 1, "penalty": "l2"}',), ('{ "penalty":"l2","C":1.0 }',),
                                ('{"C": 1, "penalty": "L2"}',)], "p string")
    sigs = [r["s"] for r in df.select(signature_params(F.col("p")).alias("s")).collect()]
    assert sigs[0] == sigs[1] and sigs[0] != sigs[2]


def test_canonical_keeps_values(spark):
    df = spark.createDataFrame([('{ "b": 0.10, "a": "x y", "c": null }',)], "p string")
    assert df.select(canonical_params(F.col("p"))).first()[0] == '{"a":"x y","b":0.10,"c":null}'
    texts = df.select(F.transform(param_entries(F.col("p")), lambda e: value_text(e["raw"]))).first()[0]
    assert texts == ["x y", "0.10", "null"]
