"""Strict JSON parsing: what counts as one object, repeated keys, types and exact number text."""

from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.functions import json as J
from recordsmith.operators.parse import parse_records

# Made-up messages for the test, including deliberately broken JSON.
MESSAGES = [
    (1, '{"a":"x","a":"y"}'),
    (2, "{'a':'x'}"),
    (3, '{"a":NaN}'),
    (4, '{"a":1,}'),
    (5, '{"a":1} xx'),
    (6, '{"a":1}  \n'),
    (7, '{"a":1}]x'),
    (8, '{"a":1},0]x'),
    (9, '{"a":1}{"b":2}'),
    (10, '{"p":185.30,"q":-0,"r":1.0E2,"s":true,"t":null,"u":[1],"v":{"w":1},"x":"\\u00e9\\/y","y":""}'),
    (11, '[1,2]'),
    (12, '"text"'),
    (13, ''),
    (14, None),
    (15, '{"a":"tab\there"}'),
    (16, '﻿{"a":1}'),
    (17, '{"Found Time":"1","a":"1","a":null}'),
    (18, '/*c*/{"a":1}'),
]


def _parsed(spark):
    session.prepare(spark)
    df = spark.createDataFrame(MESSAGES, "msg_id bigint, value string")
    return {(r["msg_id"], r["field"]): (r["json_type"], r["text"]) for r in parse_records(df).collect()}


def test_only_whole_strict_objects_parse(spark):
    got = _parsed(spark)
    parsed_ids = {m for m, _ in got}
    assert parsed_ids == {1, 6, 10, 17}


def test_repeated_key_keeps_last(spark):
    got = _parsed(spark)
    assert got[(1, "a")] == ("string", "y")
    assert got[(17, "a")] == ("null", None)
    assert got[(17, "Found Time")] == ("string", "1")


def test_types_and_text_as_written(spark):
    got = _parsed(spark)
    assert got[(10, "p")] == ("number", "185.30")
    assert got[(10, "q")] == ("number", "-0")
    assert got[(10, "r")] == ("number", "1.0E2")
    assert got[(10, "s")] == ("boolean", "true")
    assert got[(10, "t")] == ("null", None)
    assert got[(10, "u")] == ("array", None)
    assert got[(10, "v")] == ("object", None)
    assert got[(10, "x")] == ("string", "é/y")
    assert got[(10, "y")] == ("string", "")


def test_names_that_differ_in_case_only_are_told_apart(spark):
    row = spark.createDataFrame([('{"Vga": 1, "VGA": null, "a`b": "x", "d": {"VGA": 2}}',)], "t string") \
        .select(J.parse_object("t").alias("root")).select(J.members(F.col("root"), ["VGA", "a`b", "none", "d"]).alias("m")) \
        .select(*[J.json_type(F.col("m").getField(n)).alias(n) for n in ("VGA", "a`b", "none", "d")]).first()
    assert tuple(row) == ("null", "string", None, "object")


def test_a_message_is_parsed_once(spark):
    parsed = spark.createDataFrame(MESSAGES, "msg_id long, value string").select(J.parse_object("value").alias("root"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2  # the second one is for texts with a ']' only
