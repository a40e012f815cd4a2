"""A second record category: catalogue parts, cleaned by the same operators with their own rules.

Nothing here changes operator code. The category brings:

* its rule pack, declared as two small tables with the same shape as the
  display catalogue (fields and rules), validated by the same checker;
* its four stage hooks: pre-validation also requires a numeric price,
  pre-processing reads a missing type off the part name, post-processing
  leaves out a name word that repeats the type, and post-validation also
  requires a known item.

Messages are JSON objects with the keys ``PartKey``, ``Name``, ``Brand``,
``Type``, ``Size`` and ``Price``; the record key is the MD5 of ``PartKey``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.operators import catalog as C
from recordsmith.operators import normalize as N
from recordsmith.operators import validate as V
from recordsmith.operators.catalog import RulePack
from recordsmith.operators.columns import EXPANDED, NORMALIZED
from recordsmith.plans.pipeline import PipelineSpec, finish, run_pipeline

# Field catalogue of the parts category: (field, position, group, required, passthrough, key_spec, split).
PART_FIELDS = [
    ("PartKey", 1, None, True, True, False, None),
    ("Brand", 2, None, True, False, True, None),
    ("Type", 3, None, False, False, True, None),
    ("Size", 4, None, False, False, True, None),
    ("Color", 5, "Description", False, False, False, None),
    ("Item", 6, "Description", False, False, True, None),
    ("Price", 7, None, False, True, False, None),
    ("Name", 8, None, True, False, False, " "),
]

# Rule catalogue of the parts category: (rule_id, field, kind, source, label, pattern, seq).
PART_RULES = [
    (1, "Brand", "extract", None, None, r"\s*brand\s*#\s*(\d+)\s*", 1),
    (2, "Size", "extract", None, None, r"\s*(\d+)\s*", 1),
    (3, "Type", "label", None, "economy", r"\beconomy\b", 1),
    (4, "Type", "label", None, "standard", r"\bstandard\b", 2),
    (5, "Type", "label", None, "promo", r"\bpromo\b", 3),
    (6, "Type", "label", None, "small", r"\bsmall\b", 4),
    (7, "Type", "label", None, "medium", r"\bmedium\b", 5),
    (8, "Type", "label", None, "large", r"\blarge\b", 6),
    (9, "Color", "label", None, "red", r"\bred\b", 1),
    (10, "Color", "label", None, "blue", r"\bblue\b", 2),
    (11, "Color", "label", None, "green", r"\bgreen\b", 3),
    (12, "Color", "label", None, "hot", r"\bhot\b", 4),
    (13, "Color", "label", None, "small", r"\bsmall\b", 5),
    (14, "Item", "label", None, "ring", r"\brings?\b", 1),
    (15, "Item", "label", None, "widget", r"\bwidgets?\b", 2),
    (16, "Item", "label", None, "bolt", r"\bbolts?\b", 3),
    (17, "Item", "label", None, "gear", r"\bgears?\b", 4),
    (18, "Item", "label", None, "gizmo", r"\bgizmos?\b", 5),
    (19, "Color", "expand", "Name", None, r"\A(?:red|blue|green|hot|small)\z", 1),
    (20, "Item", "expand", "Name", None, r"\A(?:rings?|widgets?|bolts?|gears?|gizmos?)\z", 1),
]


def part_catalogue(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    rules = spark.createDataFrame(
        PART_RULES, "rule_id bigint, field string, kind string, source string, label string, pattern string, seq int")
    fields = spark.createDataFrame(
        PART_FIELDS, "field string, position int, grp string, required boolean, passthrough boolean, "
                     "key_spec boolean, split string")
    return rules, fields


def _pre_validate(df: DataFrame, pack: RulePack) -> Column:
    """Required keys present and a numeric price."""
    return V.has_required(pack) & (pack.cols.type("Price") == F.lit("number"))


def _pre_process(df: DataFrame, pack: RulePack) -> DataFrame:
    """Expand the name into its words; a part without a type takes the first word of its name as one."""
    cols = pack.cols
    first_word = F.substring_index(cols.raw("Name"), " ", 1)
    return N.with_expanded(df, pack).withColumn(cols.name(EXPANDED, "Type"), F.coalesce(cols.expanded("Type"), first_word))


def _post_process(df: DataFrame, pack: RulePack) -> DataFrame:
    """Nest the name words under Description, without a word that only repeats the type."""
    cols = pack.cols
    told = F.when(~cols.norm("Color").eqNullSafe(cols.norm("Type")), cols.norm("Color"))
    return N.with_nested(df.withColumn(cols.name(NORMALIZED, "Color"), told), pack)


def _post_validate(df: DataFrame, pack: RulePack) -> Column:
    """Two key specs, one of them the item: a part must say what it is."""
    return V.has_key_specs(pack) & pack.cols.norm("Item").isNotNull()


def parts_spec(spark: SparkSession) -> PipelineSpec:
    session.prepare(spark)
    rules, fields = part_catalogue(spark)
    pack = C.load_rule_pack(rules, fields, min_key_specs=2)
    return PipelineSpec(pack, key_field="PartKey", pre_validate=_pre_validate, pre_process=_pre_process,
                        post_process=_post_process, post_validate=_post_validate)


def clean_parts(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Clean part messages (msg_id, ingest_ts, key, value) into keyed, routed records."""
    spec = parts_spec(spark)
    return finish(run_pipeline(messages, spec), spec)
