"""The cleaning pipeline: validate, key, expand, normalize, nest and route every message.

``run_pipeline`` turns a DataFrame of raw messages into one result row per
message. It is a chain of narrow projections with no shuffle, so the same
plan runs on a batch table or an append-only stream, and it scales with the
number of input partitions.

A record category is described by a :class:`PipelineSpec`: its rule pack
plus four optional stage hooks, the extension points of the pipeline:

* ``pre_validate(df, pack) -> Column`` — true when a parsed message may be
  keyed; default: every required key is present.
* ``pre_process(df, pack) -> DataFrame`` — adds the field texts after
  preprocessing (``pack.cols.expanded``); default: expand composite fields by
  the expand rules.
* ``post_process(df, pack) -> DataFrame`` — adds ``_rec``, the cleaned record
  struct, from the resolved values (``pack.cols.norm``); default: nest
  grouped fields.
* ``post_validate(df, pack) -> Column`` — true when a cleaned record is good
  enough to accept; default: at least ``min_key_specs`` key specs resolved.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.operators import normalize as N
from recordsmith.operators import parse as P
from recordsmith.operators import route as RT
from recordsmith.operators import validate as V
from recordsmith.operators.catalog import RulePack
from recordsmith.operators.columns import EXPANDED, NORMALIZED, RAW, TYPE

Hook = Callable[[DataFrame, RulePack], DataFrame]
Predicate = Callable[[DataFrame, RulePack], Column]


def _default_pre_validate(df: DataFrame, pack: RulePack) -> Column:
    return V.has_required(pack)


def _default_pre_process(df: DataFrame, pack: RulePack) -> DataFrame:
    return N.with_expanded(df, pack)


def _default_post_process(df: DataFrame, pack: RulePack) -> DataFrame:
    return N.with_nested(df, pack)


def _default_post_validate(df: DataFrame, pack: RulePack) -> Column:
    return V.has_key_specs(pack)


@dataclass(frozen=True)
class PipelineSpec:
    """One record category: rules, key field and the four stage hooks."""

    pack: RulePack
    key_field: str = "URL"
    pre_validate: Predicate = _default_pre_validate
    pre_process: Hook = _default_pre_process
    post_process: Hook = _default_post_process
    post_validate: Predicate = _default_post_validate


def run_pipeline(messages: DataFrame, spec: PipelineSpec, value_col: str = "value",
                 key_col: str = "key", keep: Sequence[str] = ("msg_id", "ingest_ts"),
                 fields: Sequence[str] | None = None, record: bool | None = None) -> DataFrame:
    """Clean every message; one output row per input row, never an error for bad data.

    Besides ``keep`` columns, the result has ``key``, ``status``, ``reason``,
    ``raw`` (the value unchanged), the per-field working columns
    (:func:`working_columns`) and ``_rec`` (the cleaned record struct, NULL unless the
    record was accepted or had too few key specs). ``reason`` is the first of:
    malformed_json, missing_required (pre-validation failed), non_scalar_value,
    null_rule_field, too_few_specs (post-validation failed); NULL when accepted.

    With ``fields``, only the working columns of these fields are carried and
    ``_rec`` is left out unless ``record`` asks for it, so the rules of all other
    fields are not evaluated beyond what the outcome needs.
    """
    pack = spec.pack
    df = messages.select(*keep, F.col(key_col).alias("_in_key"), F.col(value_col).alias("raw"))
    df = P.with_members(df, pack, value_col="raw")
    df = df.withColumn("_pre_ok", spec.pre_validate(df, pack))
    df = spec.pre_process(df, pack)
    df = df.withColumn("_null_rule", N.null_after_expansion(pack, list(pack.rule_fields)))
    df = N.with_normalized(df, pack)
    df = spec.post_process(df, pack)
    reason = RT.first_reason([
        (RT.MALFORMED_JSON, ~F.col("_object")),
        (RT.MISSING_REQUIRED, ~F.col("_pre_ok")),
        (RT.NON_SCALAR_VALUE, F.col("_nested")),
        (RT.NULL_RULE_FIELD, F.col("_null_rule")),
        (RT.TOO_FEW_SPECS, ~spec.post_validate(df, pack)),
    ])
    df = df.withColumn("reason", reason)
    early = F.col("reason").isin(*RT.EARLY_REASONS)
    has_record = F.col("reason").isNull() | (F.col("reason") == RT.TOO_FEW_SPECS)
    result = df.select(
        *keep,
        F.when(early, F.col("_in_key")).otherwise(RT.url_key(pack.cols.raw(spec.key_field))).alias("key"),
        RT.status_of(F.col("reason")).alias("status"),
        "reason", "raw", *working_columns(pack, fields),
        *([F.when(has_record, F.col("_rec")).alias("_rec")] if (fields is None if record is None else record) else []),
    )
    return plan_barrier(result)


def plan_barrier(df: DataFrame) -> DataFrame:
    """Stop the optimizer from pushing later filters into the cleaning projections.

    A filter on ``status`` or ``reason`` would otherwise be rewritten in terms
    of the scan's columns, inlining the parse and every regex chain into the
    filter and computing them twice (measured 15x slower). A filter cannot pass
    an observed metric, here the number of messages, but the optimizer still
    drops columns below it: rules whose values no later step reads are not evaluated.
    """
    return df.observe(f"messages_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("n"))


def working_columns(pack: RulePack, fields: Sequence[str] | None = None) -> list[str]:
    """Per-field working columns a cleaned feed carries for later views.

    Types and parsed texts of the composites, texts after expansion of the
    rule fields, and resolved values of every output leaf, or those of
    ``fields`` only; the rest stays inside the cleaning projections.
    """
    cols = pack.cols
    wanted = lambda name: fields is None or name in fields
    composites = [c.name for c in pack.composites if wanted(c.name)]
    out = [cols.name(TYPE, n) for n in composites] + [cols.name(RAW, n) for n in composites]
    out += [cols.name(EXPANDED, n) for n in pack.rule_fields if wanted(n)]
    return out + [cols.name(NORMALIZED, f.name) for f in pack.output_fields if wanted(f.name)]


def finish(cleaned: DataFrame, spec: PipelineSpec, keep: Sequence[str] = ("msg_id", "ingest_ts")) -> DataFrame:
    """Public columns of a cleaned feed: keep columns, key, status, reason, raw and record JSON."""
    return cleaned.select(*keep, "key", "status", "reason", "raw",
                          P.record_json(F.col("_rec"), spec.pack).alias("record"))
