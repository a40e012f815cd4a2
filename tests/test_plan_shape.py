"""The cleaning plan is narrow and JVM-only: no shuffle, no Python evaluation, filters kept above it."""

from pyspark.sql import functions as F

from recordsmith.operators import parse
from recordsmith.plans import display, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_exchange_or_python(spark, small_tables):
    plan = _plan(display.clean_listings_batch(spark, small_tables).filter(F.col("status") == "accepted"))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "FileScan parquet" in plan


def _count(df, text):
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "100000")
    return df._jdf.queryExecution().optimizedPlan().toString().count(text)


def test_filters_do_not_copy_the_parse(spark, small_tables):
    whole = _count(display.clean_listings_batch(spark, small_tables), "from_json")
    accepted = display.clean_listings_batch(spark, small_tables).filter(F.col("status") == "accepted")
    assert 0 < whole == _count(accepted, "from_json")
    assert _count(display.derive_key(spark, small_tables), "from_json") <= whole + 1


def test_only_wanted_fields_are_matched(spark, small_tables):
    matches = lambda df: _count(df, "RLIKE")
    whole = matches(display.normalize_fields(spark, small_tables))
    assert 0 < matches(display.normalize_brand(spark, small_tables)) < 0.6 * whole
    assert matches(reports.distinct_keys_daily_approx(spark, small_tables)) < 0.6 * whole


def test_rules_of_unread_fields_are_dropped(spark, small_tables):
    whole = _count(display.normalize_fields(spark, small_tables), "RLIKE")
    assert 0 < _count(reports.key_spec_conflicts(spark, small_tables), "RLIKE") < 0.6 * whole


def test_members_are_found_in_one_pass(spark, small_tables):
    pack = display.display_spec(spark, small_tables).pack
    feed = spark.createDataFrame([('{"URL": "u", "Brand": 5, "Price": null}',)], "value string")
    found = parse.with_members(parse.with_root(feed), pack)
    assert "$['" not in found._jdf.queryExecution().optimizedPlan().toString()  # no lookup for a single field
    cols = pack.cols
    row = found.select(*[c for n in ("URL", "Brand", "Price", "HDMI") for c in (cols.type(n), cols.raw(n))]).first()
    assert tuple(row) == ("string", "u", "number", "5", "null", None, None, None)


def test_types_are_looked_up_only_where_members_are_not_strings(spark, small_tables):
    # One expression for all fields, not one for each.
    assert 0 < _count(display.clean_listings_batch(spark, small_tables), "schemaOfVariant") < 10


# Messages made up for the test: every way in which a member may not be a plain string.
MESSAGES = [
    ('{"URL": "u", "Brand": "B [x] {y}", "Rating": 4.50, "InStock": true}', "string", "B [x] {y}", False),
    ('{"URL":"u","Brand":"say \\"Brand\\": 5"}', "string", 'say "Brand": 5', False),
    ('{"URL": "u", "Brand": 185.30}', "number", "185.30", False),
    ('{"URL": "u", "\\u0042rand": 1E2}', "number", "1E2", False),
    ('{"URL": "u", "Brand"\n :\t7.0}', "number", "7.0", False),
    ('{"URL": "u", "Brand": "5"}', "string", "5", False),
    ('{"URL": "u", "Brand": "x", "Brand": null}', "null", None, False),
    ('{"URL": "u", "Brand": null, "Brand": "x"}', "string", "x", False),
    ('{"URL": "u", "Brand": false}', "boolean", "false", False),
    ('{"URL": "u", "Brand": ["x"]}', "array", None, True),
    ('{"URL": "u", "Brand": "x", "Other": {"Brand": 1}}', "string", "x", True),
    ('{"URL": "u", "brand": 5}', None, None, False),
    ('{"URL": "u", "Brand": "x"} ]', None, None, False),
]


def test_members_of_every_kind(spark, small_tables):
    pack = display.display_spec(spark, small_tables).pack
    feed = spark.createDataFrame([(i, m[0]) for i, m in enumerate(MESSAGES)], "i int, value string")
    found = parse.with_members(parse.with_root(feed), pack)
    rows = found.orderBy("i").select(pack.cols.type("Brand"), pack.cols.raw("Brand"), "_nested").collect()
    assert [tuple(r) for r in rows] == [m[1:] for m in MESSAGES]
