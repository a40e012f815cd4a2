"""The parts category: each of its stage hooks changes the outcome of a part made up for the test."""

import json

import pytest

from recordsmith.plans.parts import clean_parts

PART = {"PartKey": "7", "Name": "red bolt", "Brand": "Brand#3", "Type": "LARGE", "Size": 4, "Price": 9.5}


@pytest.fixture(scope="module")
def clean(spark):
    def run(**changes):
        part = {k: v for k, v in (PART | changes).items() if v is not None}
        messages = spark.createDataFrame([(1, None, None, json.dumps(part))],
                                         "msg_id bigint, ingest_ts timestamp, key string, value string")
        row = clean_parts(spark, messages).first()
        return row["reason"], json.loads(row["record"] or "null")
    return run


def test_complete_part(clean):
    reason, record = clean()
    assert reason is None
    assert record == {"PartKey": "7", "Brand": "3", "Type": "large", "Size": "4", "Price": "9.5",
                      "Description": {"Color": "red", "Item": "bolt"}}


def test_price_must_be_a_number(clean):
    assert clean(Price="cheap") == ("missing_required", None)


def test_missing_type_is_read_off_the_name(clean):
    assert clean(Type=None, Name="small ring")[1]["Type"] == "small"


def test_word_that_repeats_the_type_is_left_out(clean):
    assert clean(Type="SMALL", Name="small ring")[1]["Description"] == {"Item": "ring"}


def test_part_without_a_known_item_is_rejected(clean):
    assert clean(Name="red thing")[0] == "too_few_specs"
