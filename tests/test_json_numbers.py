"""Number texts come from the top level of a message, as written; long values parse."""

import pytest
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.functions import json as J
from recordsmith.operators import parse as P


@pytest.mark.parametrize("text, expected", [
    ('{"Price":185.30,"Specs":{"Price":9.10}}', {"Price": "185.30", "Specs": None}),
    ('{"a\\/b":1.50}', {"a/b": "1.50"}),
    ('{"Pr\\u0069ce":2.00}', {"Price": "2.00"}),
    ('{"Price":1.0,"Price":2.50}', {"Price": "2.50"}),
    ('{"T":"a [ b","Price":1.50,"U":"c ] { d","L":[[1.0],{"Price":3.0}]}', {"T": "a [ b", "Price": "1.50", "U": "c ] { d", "L": None}),
    ('{"t":"say \\"Price\\":7.70","Price":-1.20e+3}', {"t": 'say "Price":7.70', "Price": "-1.20e+3"}),
])
def test_number_text(spark, text, expected):
    session.prepare(spark)
    rows = P.parse_records(spark.createDataFrame([(1, text)], "msg_id long, value string")).collect()
    assert {r["field"]: r["text"] for r in rows} == expected


def test_long_values_parse(spark):
    session.prepare(spark)
    texts = ['{"a":"' + "x" * 21_000_000 + '"}', '{"a":' + "1" * 1200 + "}", '{"a":' + "[" * 1200 + "]" * 1200 + "}"]
    for text in texts:
        df = spark.createDataFrame([(text,)], "t string")
        assert df.filter(J.parse_object(F.col("t")).isNotNull()).count() == 1


def test_many_escapes(spark):
    text = '{"d":"' + '\\"' * 50_000 + '","Price":1.10,"n":{"Price":2}}'
    tokens = spark.createDataFrame([(text,)], "t string").select(J.number_tokens("t").alias("n")).first()["n"]
    assert [(x["name"], x["token"]) for x in tokens] == [("Price", "1.10")]
