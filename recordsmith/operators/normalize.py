"""Expansion of composite fields and rule-driven normalization of field texts.

The cleaning keeps one wide row per message with flat working columns per
field (see :mod:`recordsmith.operators.columns`): texts as parsed, texts after
expansion, and resolved values. The long operators (``field_values_long``)
unpivot those wide columns into one row per (message, field) for reporting;
they never re-run the parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions import rules as R
from recordsmith.operators.catalog import RulePack
from recordsmith.operators.columns import EXPANDED, KINDS, NORMALIZED


def composite_pieces(pack: RulePack) -> dict[str, Column]:
    """Pieces of each composite that holds a string, keyed by composite name."""
    cols = pack.cols
    return {c.name: R.pieces(F.when(cols.type(c.name) == "string", cols.raw(c.name)), c.split)
            for c in pack.composites}


def expansion_targets(pack: RulePack, source: str) -> list[str]:
    return [f.name for f in pack.fields if pack.expand_patterns(f.name, source)]


def with_expanded(df: DataFrame, pack: RulePack) -> DataFrame:
    """Add every consumed field's text after expanding composites.

    A composite is split by its field's pattern; empty pieces are dropped and
    pieces are not trimmed. Each piece goes to every field with an expand rule
    of that source whose pattern occurs in it (ignoring ASCII case); the last
    such piece replaces the field's own text. Composites expand in position
    order, so a later composite overrides an earlier one.
    """
    cols = pack.cols
    piece_cols = {name: f"_pieces_{i}" for i, name in enumerate(c.name for c in pack.composites)}
    staged = df.withColumns({piece_cols[n]: p for n, p in composite_pieces(pack).items()}) if piece_cols else df
    texts = {}
    for f in pack.fields:
        value = cols.raw(f.name)
        for comp in pack.composites:  # later composites take precedence
            patterns = pack.expand_patterns(f.name, comp.name)
            if patterns:
                value = F.coalesce(R.last_matching_piece(F.col(piece_cols[comp.name]), patterns), value)
        texts[cols.name(EXPANDED, f.name)] = value
    return staged.withColumns(texts).drop(*piece_cols.values())


def null_after_expansion(pack: RulePack, names: Sequence[str]) -> Column:
    """True when one of ``names`` is JSON null and received no piece."""
    cols = pack.cols
    cond = F.lit(False)
    for n in names:
        cond = cond | ((F.try_element_at(F.col(KINDS), F.lit(n)) == "null") & cols.expanded(n).isNull())
    return F.when(F.col(KINDS).isNotNull(), cond).otherwise(F.lit(False))


def resolve_expr(pack: RulePack, name: str, text: Column) -> Column:
    """Resolved value of one rule field: non-empty extraction, else the longest label, else NULL."""
    extracted = R.extract_value(text, pack.extract_rules(name))
    label = R.canonical_label(text, pack.label_rules(name))
    if not pack.extract_rules(name):
        return label
    if not pack.label_rules(name):
        return extracted
    return F.coalesce(extracted, label)


def with_normalized(df: DataFrame, pack: RulePack) -> DataFrame:
    """Add one resolved value per output leaf.

    Rule fields hold their resolved value; passthrough fields hold their text
    unchanged (a passthrough copy wins over rules); other leaves are NULL.
    """
    cols = pack.cols
    values = {}
    for f in pack.output_fields:
        if f.passthrough:
            v = cols.raw(f.name)
        elif f.name in pack.rule_fields:
            v = resolve_expr(pack, f.name, cols.expanded(f.name))
        else:
            v = F.lit(None).cast("string")
        values[cols.name(NORMALIZED, f.name)] = v
    return df.withColumns(values)


def record_struct(pack: RulePack) -> Column:
    """The cleaned record struct: top-level leaves, then one struct per group."""
    cols = pack.cols
    parts = [cols.norm(n).alias(n) for n in pack.top_level]
    parts += [F.struct(*[cols.norm(m).alias(m) for m in members]).alias(g) for g, members in pack.groups.items()]
    return F.struct(*parts)


def with_nested(df: DataFrame, pack: RulePack, record_col: str = "_rec") -> DataFrame:
    """Add the cleaned record struct built from the resolved values."""
    return df.withColumn(record_col, record_struct(pack))


def record_leaf(pack: RulePack, record: Column, name: str) -> Column:
    """One leaf of a nested record struct, wherever its group puts it."""
    for g, members in pack.groups.items():
        if name in members:
            return record[g][name]
    return record[name]


def field_values_long(df: DataFrame, pack: RulePack, names: Sequence[str], keep: Sequence[str],
                      with_extract: bool = False, with_label: bool = False,
                      with_resolved: bool = True) -> DataFrame:
    """Unpivot expanded texts into one row per (message, field) with present text.

    Rows whose text after expansion is absent or JSON null are left out. The
    per-field expressions are evaluated in the wide row and then unpivoted,
    so each field's rules run only on that field's text.
    """
    cols = pack.cols
    entries = []
    for n in names:
        text = cols.expanded(n)
        parts = [F.lit(n).alias("field"), text.alias("raw")]
        if with_extract:
            parts.append(R.extract_value(text, pack.extract_rules(n)).alias("extracted"))
        if with_label:
            parts.append(R.canonical_label(text, pack.label_rules(n)).alias("label"))
        if with_resolved:
            parts.append((cols.norm(n) if n in pack.by_name and not pack.by_name[n].passthrough
                          else resolve_expr(pack, n, text)).alias("resolved"))
        entries.append(F.struct(*parts))
    return (df.select(*keep, F.inline(F.array(*entries)))
            .filter(F.col("raw").isNotNull()))
