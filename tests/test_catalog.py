"""Rule catalogue validation: compile check, group counts, problems, refusal to start."""

import pytest

from recordsmith.operators.catalog import RuleCatalogError, check_rule_catalog, load_rule_pack

FIELDS = [("A", 1, None, True, True, False, None), ("B", 2, "G", False, False, True, None),
          ("C", 3, None, False, False, False, "[\\n,]")]
# Made-up rules for the test, several deliberately broken.
RULES = [
    (1, "B", "extract", None, None, r"(\d+)x(\d+)", 1),
    (2, "B", "extract", None, None, r"\d+", 2),
    (3, "B", "label", None, None, "yes", 1),
    (4, "B", "expand", "A", None, "b", 1),
    (5, "Z", "label", None, "z", "z", 1),
    (6, "B", "label", None, "x", "(unclosed", 2),
    (7, "B", "extract", None, None, r"[(](\d+)(?:x)(?<n>y)\(", 3),
    (8, "B", "expand", "C", None, "b", 2),
]


def _frames(spark, rules):
    r = spark.createDataFrame(rules, "rule_id bigint, field string, kind string, source string, label string, pattern string, seq int")
    f = spark.createDataFrame(FIELDS, "field string, position int, grp string, required boolean, passthrough boolean, key_spec boolean, split string")
    return r, f


def test_problems_in_order(spark):
    r, f = _frames(spark, RULES)
    got = {row["rule_id"]: (row["valid"], row["n_groups"], row["problem"]) for row in check_rule_catalog(r, f).collect()}
    assert got[1] == (True, 2, None)
    assert got[2] == (True, 0, "no_groups")
    assert got[3] == (True, 0, "missing_label")
    assert got[4] == (True, 0, "bad_source")
    assert got[5] == (True, 0, "unknown_field")
    assert got[6] == (False, None, "bad_pattern")
    assert got[7] == (True, 2, None)
    assert got[8] == (True, 0, None)


def test_refuses_to_start(spark):
    r, f = _frames(spark, RULES)
    with pytest.raises(RuleCatalogError):
        load_rule_pack(r, f)


def test_loads_clean_catalogue(spark):
    r, f = _frames(spark, [RULES[0], RULES[6], RULES[7]])
    pack = load_rule_pack(r, f)
    assert pack.rule_fields == ("B",)
    assert [c.name for c in pack.composites] == ["C"]
    assert pack.groups == {"G": ("B",)}
