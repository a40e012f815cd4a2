"""Column functions for strict JSON objects held in a string column.

Strict parsing uses Spark's variant type, whose members are found by a binary
search in its key dictionary; :func:`member_texts` reads plain texts. Three details make
the parse strict and faithful:

* The parser rejects single quotes, ``NaN``, comments, trailing commas and raw
  control characters, but it stops after the first value and ignores what
  follows. Parsing the text wrapped as ``[text]`` (which must give exactly one
  element) and as ``{"k":text}`` (which must parse) rejects every non-blank
  tail: a tail that starts with ``]`` breaks the second wrapper, any other tail
  breaks the first one or adds elements to it. Its limits on the length of
  strings and numbers and on nesting are lifted.
* A repeated key keeps its last occurrence (``spark.sql.variant.allowDuplicateKeys``,
  set by :func:`recordsmith.session.prepare`).
* The variant stores numbers as decimals or doubles, which loses spelling such
  as trailing zeros (``185.30``). The tokens are therefore read back from the
  raw text, only for messages that have numbers at their top level.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_TYPES = ("string", "number", "boolean", "null", "array", "object")

# Characters up to U+0020, the set Java's String.trim() removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

_NO_LIMIT = str(2**31 - 1)
_STRICT = {"maxStringLen": _NO_LIMIT, "maxNumLen": _NO_LIMIT, "maxNestingDepth": _NO_LIMIT,
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

MALFORMED = "_malformed"

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# An array or object that holds no other one; strings are matched first and kept.
_INNERMOST = rf'({_STRING})|[\[{{](?:[^\[\]{{}}"]++|{_STRING})*+[\]}}]'
_NUMBER_MEMBER = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"[ \t\n\r]*+:[ \t\n\r]*+(-?[0-9][0-9.eE+-]*+)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text: str | Column) -> Column:
    """Variant of the JSON object in ``text``; NULL unless the whole text is one strict object."""
    text = _col(text)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "variant", _STRICT)
    # The second wrapper only matters when the text holds a ']' somewhere.
    closed = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), "variant", _STRICT).isNotNull()
    is_object = text.rlike(rf"\A{_SPACE}\{{[^\]]*+\z") | (text.rlike(rf"\A{_SPACE}\{{") & closed)
    element = lambda w, i: F.try_variant_get(w, f"$[{i}]", "variant")
    # Inside a transform the text is parsed once, however often the result is used.
    root = F.transform(F.array(wrapped), lambda w: F.when(element(w, 1).isNull(), element(w, 0)))
    return F.when(is_object, F.element_at(root, 1))


def object_map(root: Column) -> Column:
    """All top-level members of a parsed object as ``map<string, variant>``."""
    return F.try_variant_get(root, "$", "map<string,variant>")


def member(root: Column, name: str) -> Column:
    """The member ``name`` of a parsed object: SQL NULL when absent, a variant otherwise."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(root, f"$['{escaped}']", "variant")


def _struct_of(names: Sequence[str], kind: str) -> str:
    return "struct<" + ", ".join(f"`{n.replace('`', '``')}`: {kind}" for n in names) + ">"


def members(root: Column, names: Sequence[str]) -> Column:
    """The members ``names`` of a parsed object as one struct of variants, found in a single pass over the object."""
    return F.try_variant_get(root, "$", _struct_of(names, "variant"))


def member_texts(text: str | Column, names: Sequence[str]) -> Column:
    """The members ``names`` of the JSON object at the start of ``text`` as one struct of strings.

    Reading them from the text costs less than casting each from a variant.
    Numbers lose their spelling, and arrays and objects are given as JSON. One more
    member, :data:`MALFORMED`, is NULL unless the object breaks the JSON syntax.
    """
    return F.from_json(_col(text), _struct_of([*names, MALFORMED], "string"), _STRICT | {"columnNameOfCorruptRecord": MALFORMED})


def all_strings(text: str | Column, names: Sequence[str]) -> Column:
    """Whether the text of a JSON object shows that it holds no array or object and that its ``names`` are strings.

    One scan of the text, much cheaper than asking each member for its type. It
    is never true by mistake, but may be false where both hold: when a name is
    spelled with escapes, or there is unusual space around a colon.
    """
    known = "|".join(re.sub(r"([!-/:-@\[-`{-~])", r"\\\1", n) for n in names)
    other = rf'(?<!"(?:{known})": ?)' if names else ""
    member = rf'"[^"\\]*+": ?+(?:{_STRING}|{other}[^" \t\n\r\[{{,}}]++)'
    return _col(text).rlike(rf"(?s)\A{_SPACE}\{{(?:{_SPACE}{member}{_SPACE},?+)*+{_SPACE}\}}{_SPACE}\z")


def may_hold_nested(text: str | Column) -> Column:
    """False only for objects without an array or object in them: no ``[`` and no second ``{``."""
    text = _col(text)
    return (F.instr(text, "[") > 0) | (F.substring_index(text, "{", 2) != text)


def json_type(v: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, array or object."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .when(F.startswith(schema, F.lit("ARRAY")), "array")
            .when(F.startswith(schema, F.lit("OBJECT")), "object")
            .otherwise("number"))


def may_have_numbers(text: str | Column) -> Column:
    """False only for texts without a number after a colon; cheaper than looking for the tokens."""
    return _col(text).rlike(r":[ \t\n\r]*-?[0-9]")


def number_tokens(text: str | Column) -> Column:
    """Name and token, as written, of every number at the top level of a JSON object, in order.

    Nested arrays and objects are taken out first, from the innermost outwards;
    most texts have none and are read as they are. Names are decoded, so an
    escaped spelling gives the same name.
    """
    text = _col(text)
    inner = F.regexp_replace(text, r"^[ \t\n\r]*\{|\}[ \t\n\r]*$", "")
    opened = F.length(text) - F.length(F.translate(text, "[{", ""))
    flat = F.when(may_hold_nested(text), F.aggregate(
        F.sequence(F.lit(1), opened), F.struct(inner.alias("text"), F.lit(False).alias("done")),
        lambda acc, _: F.when(acc["done"], acc).otherwise(_without_innermost(acc["text"])))["text"]).otherwise(text)
    names = F.regexp_extract_all(flat, F.lit(_NUMBER_MEMBER), F.lit(1))
    tokens = F.regexp_extract_all(flat, F.lit(_NUMBER_MEMBER), F.lit(2))
    decoded = F.transform(names, lambda n: F.when(F.instr(n, "\\") == 0, n).otherwise(
        F.try_variant_get(F.try_parse_json(F.concat(F.lit('"'), n, F.lit('"'))), "$", "string")))
    return F.arrays_zip(decoded.alias("name"), tokens.alias("token"))


def _without_innermost(text: Column) -> Column:
    """The text without its innermost arrays and objects, and whether there was none."""
    less = F.regexp_replace(text, _INNERMOST, "$1")
    return F.struct(less.alias("text"), (F.length(less) == F.length(text)).alias("done"))


def number_token(numbers: Column, name: str | Column) -> Column:
    """The last token of ``name`` in the result of :func:`number_tokens`."""
    return F.try_element_at(F.filter(numbers, lambda n: n["name"] == name), F.lit(-1))["token"]


def scalar_text(v: Column, vtype: Column, numbers: Column, name: str | Column) -> Column:
    """Text of a scalar member: decoded string, or the number or boolean as written.

    ``numbers`` comes from :func:`number_tokens`; of a repeated name the last
    one counts. NULL for absent members, JSON null, arrays and objects.
    """
    return (F.when(vtype == "string", F.try_variant_get(v, "$", "string"))
            .when(vtype == "boolean", F.try_variant_get(v, "$", "string"))
            .when(vtype == "number", F.coalesce(number_token(numbers, name), F.try_variant_get(v, "$", "string"))))


def trim_control(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (Java ``String.trim``)."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))
