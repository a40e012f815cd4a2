"""Parsing raw messages into typed members, and serializing cleaned records back to JSON.

``parse_records`` is the long, one-row-per-member view used for profiling
(types, unknown keys). The cleaning itself (``with_members``) reads the texts of
the fields it needs in one pass, and asks for types only where not all are strings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions import json as J
from recordsmith.operators.catalog import RulePack
from recordsmith.operators.columns import KINDS, RAW, TYPE

ROOT = "_root"
NUMBERS = "_numbers"
MEMBERS = "_members"
PLAIN = "_plain"
OBJECT = "_object"


def with_root(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_root``: the strictly parsed JSON object of ``value_col``, NULL when not one."""
    return df.withColumn(ROOT, J.parse_object(F.col(value_col)))


def with_members(df: DataFrame, pack: RulePack, names: Sequence[str] | None = None,
                 value_col: str = "value") -> DataFrame:
    """Add typed members of the JSON object in ``value_col`` for ``names`` (default: every field the pack reads).

    Per field: the JSON type (NULL when absent) and the scalar text, i.e. the
    decoded string, or a number or boolean as written; NULL for absent, JSON
    null, arrays and objects (see :class:`~recordsmith.operators.columns.FieldColumns`).
    Also adds ``_object``: whether the value is one strict JSON object,
    ``_nested``: whether any member of the object, known or not, is
    an array or object, and ``_kinds``: the types of all members by name, NULL
    when every field of ``names`` is a string or absent and nothing is nested.
    """
    cols = pack.cols
    names = pack.consumed if names is None else names
    root = F.col(ROOT)
    value = F.col(value_col)
    # names that differ only in case cannot be told apart in a struct
    spelled = Counter([J.MALFORMED, *(n.lower() for n in names)])
    together = [n for n in names if spelled[n.lower()] == 1]
    read = df.withColumns({MEMBERS: J.member_texts(value, together),
                           PLAIN: J.all_strings(value, names) if len(together) == len(names) else F.lit(False)})
    # Most messages hold strings only and need no more; the others are parsed into a variant, which has the types.
    plain = F.coalesce(F.col(PLAIN) & F.col(MEMBERS).getField(J.MALFORMED).isNull(), F.lit(False))
    parsed = read.withColumn(PLAIN, plain).withColumn(ROOT, F.when(~F.col(PLAIN), J.parse_object(value)))
    is_object = F.col(PLAIN) | root.isNotNull()
    staged = parsed.withColumns({OBJECT: is_object, MEMBERS: F.when(is_object, F.col(MEMBERS)), KINDS: F.when(
        root.isNotNull(), F.transform_values(J.object_map(root), lambda _, v: J.json_type(v)))})
    kinds = F.col(KINDS)
    kind = {n: F.try_element_at(kinds, F.lit(n)) for n in names}
    any_number = F.when(kinds.isNotNull(), F.lit("number").isin([kind[n] for n in names]) if names else F.lit(False))
    nested = F.exists(F.map_values(kinds), lambda k: k.isin("array", "object"))
    staged = staged.withColumns({NUMBERS: F.when(any_number, J.number_tokens(value)),
                                 "_nested": F.coalesce(nested, F.lit(False))})
    text = {n: F.col(MEMBERS).getField(n) if n in together else F.try_variant_get(J.member(root, n), "$", "string")
            for n in names}
    typed = {cols.name(TYPE, n): F.when(kinds.isNotNull(), kind[n]).when(text[n].isNotNull(), "string") for n in names}
    texts = {cols.name(RAW, n): F.when(kinds.isNull() | kind[n].isin("string", "boolean"), text[n])
             .when(kind[n] == "number", F.coalesce(J.number_token(F.col(NUMBERS), n), text[n])) for n in names}
    return staged.withColumns(typed | texts).drop(NUMBERS, MEMBERS, PLAIN, ROOT)


def parse_records(feed: DataFrame, value_col: str = "value", keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """One row per (message, distinct key of its JSON object): ``field``, ``json_type`` and ``text``.

    Messages whose value is not one strict JSON object give no rows. A
    repeated key counts once, with its last occurrence. ``text`` is the
    decoded string, or the number or boolean token as written; NULL for null,
    arrays and objects.
    """
    parsed = with_root(feed.select(*keep, F.col(value_col).alias("_value")), "_value")
    numbered = parsed.select(*keep, ROOT, F.when(F.col(ROOT).isNotNull() & J.may_have_numbers("_value"),
                                                           J.number_tokens("_value")).alias(NUMBERS))
    members = numbered.select(*keep, NUMBERS, F.explode(J.object_map(F.col(ROOT))).alias("field", "_v"))
    typed = members.select(*keep, NUMBERS, "field", "_v", J.json_type(F.col("_v")).alias("json_type"))
    text = J.scalar_text(F.col("_v"), F.col("json_type"), F.col(NUMBERS), F.col("field"))
    return typed.select(*keep, "field", "json_type", text.alias("text"))


def record_json(record: Column, pack: RulePack) -> Column:
    """JSON text of a cleaned record struct.

    Passthrough leaves are always written, as JSON null when they have no
    value; every other leaf is written only when it has a value; every group
    object is always written, ``{}`` when none of its leaves has a value.
    """
    explicit = [n for n in pack.top_level if n in pack.passthrough]
    optional = [n for n in pack.top_level if n not in pack.passthrough]
    parts = []
    if explicit:
        parts.append(F.to_json(F.struct(*[record[n].alias(n) for n in explicit]),
                               {"ignoreNullFields": "false"}))
    rest = [record[n].alias(n) for n in optional] + [record[g].alias(g) for g in pack.groups]
    if rest:
        parts.append(F.to_json(F.struct(*rest), {"ignoreNullFields": "true"}))
    if not parts:
        return F.when(record.isNotNull(), F.lit("{}"))
    if len(parts) == 1:
        return F.when(record.isNotNull(), parts[0])
    head, tail = parts
    # Join two serialized objects: drop the first one's closing brace and the
    # second one's opening brace; the optional part may serialize to "{}".
    head_body = head.substr(F.lit(1), F.length(head) - 1)
    tail_body = tail.substr(F.lit(2), F.length(tail))
    joined = F.when(tail == F.lit("{}"), head).otherwise(F.concat(head_body, F.lit(","), tail_body))
    return F.when(record.isNotNull(), joined)


def serialize_records(cleaned: DataFrame, pack: RulePack, record_col: str = "_rec",
                      keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """JSON text of each cleaned record that exists; see :func:`record_json`."""
    return (cleaned.filter(F.col(record_col).isNotNull())
            .select(*keep, record_json(F.col(record_col), pack).alias("json")))
