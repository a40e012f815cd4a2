"""Keying, outcome routing and reject views of a cleaned feed.

Routing is a column, not a split: one pass computes ``status`` and
``reason`` for every message, and accepted and rejected outputs are views of
that one result (or one partitioned write), so nothing is read or normalized
twice and no message can be lost between branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED_JSON = "malformed_json"
MISSING_REQUIRED = "missing_required"
NON_SCALAR_VALUE = "non_scalar_value"
NULL_RULE_FIELD = "null_rule_field"
TOO_FEW_SPECS = "too_few_specs"

REASONS = (MALFORMED_JSON, MISSING_REQUIRED, NON_SCALAR_VALUE, NULL_RULE_FIELD, TOO_FEW_SPECS)
EARLY_REASONS = (MALFORMED_JSON, MISSING_REQUIRED)

ACCEPTED = "accepted"
REJECTED = "rejected"


def url_key(text: Column) -> Column:
    """Lowercase hex MD5 of a key field's UTF-8 text, as written (no trimming or case change).

    ``text`` is the field's scalar text: a number or boolean hashes its text;
    NULL (absent, JSON null, array or object) gives a NULL key.
    """
    return F.md5(text)


def first_reason(conditions: list[tuple[str, Column]]) -> Column:
    """The first reason whose condition holds; NULL when none does (the catch-all is acceptance)."""
    chain = None
    for reason, cond in conditions:
        chain = F.when(cond, F.lit(reason)) if chain is None else chain.when(cond, F.lit(reason))
    return chain


def status_of(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def route_records(cleaned: DataFrame) -> DataFrame:
    """One route per message: accepted when it has no reject reason, else rejected."""
    return cleaned.select("msg_id", status_of(F.col("reason")).alias("route"))


def quarantine_errors(cleaned: DataFrame) -> DataFrame:
    """Messages that broke a stage (unreadable, non-scalar, null rule field), with reason and payload."""
    return (cleaned.filter(F.col("reason").isin(MALFORMED_JSON, NON_SCALAR_VALUE, NULL_RULE_FIELD))
            .select("msg_id", "reason", "raw"))


def union_rejects(cleaned: DataFrame) -> DataFrame:
    """Early and late rejects as one output, duplicates kept (one scan, no set operation)."""
    stage = F.when(F.col("reason").isin(*EARLY_REASONS), F.lit("early")).otherwise(F.lit("late"))
    return (cleaned.filter(F.col("status") == REJECTED)
            .select("msg_id", stage.alias("stage"), "reason", "key"))
