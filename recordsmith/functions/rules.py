"""Column builders for the three rule kinds of a rule pack.

All patterns are Java regular expressions applied with ``(?i)``, which folds
ASCII letters only, exactly as ``rlike`` and ``regexp_extract`` evaluate them
inside the JVM. Each builder returns one native expression, so a whole rule
pack compiles into a single projection with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsmith.functions.json import trim_control


def anywhere(pattern: str) -> str:
    """Pattern that matches when ``pattern`` occurs anywhere, ignoring ASCII case."""
    return "(?i)" + pattern


def whole(pattern: str) -> str:
    """Pattern that matches only when ``pattern`` spans the whole text.

    ``\\A`` and ``\\z`` are used rather than ``^`` and ``$``, which would also
    accept a trailing line terminator.
    """
    return "(?i)\\A(?:" + pattern + ")\\z"


def extract_candidate(text: Column, pattern: str, n_groups: int) -> Column:
    """The capture groups of a whole-text match joined by one space (unmatched groups as empty)."""
    p = whole(pattern)
    groups = [F.regexp_extract(text, p, i) for i in range(1, n_groups + 1)]
    return groups[0] if n_groups == 1 else F.concat_ws(" ", *groups)


def extract_value(text: Column, rules: Sequence[tuple[int, str, int]]) -> Column:
    """Whole-match extraction; ``rules`` are ``(seq, pattern, n_groups)``.

    Among matching patterns that capture, the highest ``seq`` decides. Its
    joined groups are trimmed of characters up to U+0020; an empty result is
    NULL, so label rules can still resolve the value.
    """
    capturing = [r for r in sorted(rules, key=lambda r: r[0], reverse=True) if r[2] > 0]
    if not capturing:
        return F.lit(None).cast("string")
    # The last rule needs no test: without a match its groups are empty, which gives NULL as well.
    *tested, (_seq, pattern, n_groups) = capturing
    last = extract_candidate(text, pattern, n_groups)
    chain = None
    for _seq, pattern, n_groups in tested:
        cond = text.rlike(whole(pattern))
        value = extract_candidate(text, pattern, n_groups)
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    return F.nullif(trim_control(last if chain is None else chain.otherwise(last)), F.lit(""))


def label_order(rules: Sequence[tuple[int, str, str]]) -> list[tuple[int, str, str]]:
    """Order ``(seq, label, pattern)`` rules so that the first match is the winning label.

    The longest label wins (length in UTF-16 code units, as Java counts it);
    among labels of equal length, the one whose lowest-seq matching rule has
    the lower seq wins, which is the first match in ``seq`` order.
    """
    return sorted(rules, key=lambda r: (-(len(r[1].encode("utf-16-le")) // 2), r[0]))


def canonical_label(text: Column, rules: Sequence[tuple[int, str, str]]) -> Column:
    """Canonical label whose pattern occurs in ``text``; NULL when none applies."""
    chain = None
    for _seq, label, pattern in label_order(rules):
        cond = text.rlike(anywhere(pattern))
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return F.lit(None).cast("string") if chain is None else chain


def winning_label_rule(text: Column, rules: Sequence[tuple[int, int, str, str]]) -> Column:
    """``rule_id`` of the rule that decides the label: the lowest-seq matching rule of the winning label.

    ``rules`` are ``(rule_id, seq, label, pattern)``.
    """
    by_label: dict[str, list[tuple[int, int, str, str]]] = {}
    for r in rules:
        by_label.setdefault(r[2], []).append(r)
    winner = canonical_label(text, [(r[1], r[2], r[3]) for r in rules])
    chain = None
    for label, members in by_label.items():
        inner = None
        for rule_id, _seq, _label, pattern in sorted(members, key=lambda r: r[1]):
            cond = text.rlike(anywhere(pattern))
            inner = F.when(cond, F.lit(rule_id)) if inner is None else inner.when(cond, F.lit(rule_id))
        cond = winner == F.lit(label)
        chain = F.when(cond, inner) if chain is None else chain.when(cond, inner)
    return F.lit(None).cast("long") if chain is None else chain


def deciding_extract_rule(text: Column, rules: Sequence[tuple[int, int, str, int]]) -> Column:
    """``rule_id`` of the extract rule whose whole match decides the value, when it is non-empty.

    ``rules`` are ``(rule_id, seq, pattern, n_groups)``.
    """
    chain = None
    for rule_id, _seq, pattern, n_groups in sorted(rules, key=lambda r: r[1], reverse=True):
        if n_groups <= 0:
            continue
        cond = text.rlike(whole(pattern))
        value = F.when(F.nullif(trim_control(extract_candidate(text, pattern, n_groups)), F.lit("")).isNotNull(),
                       F.lit(rule_id))
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    return F.lit(None).cast("long") if chain is None else chain


def pieces(composite: Column, split_pattern: str) -> Column:
    """Non-empty pieces of a composite text split by a regular expression; pieces are not trimmed."""
    return F.filter(F.split(composite, split_pattern, -1), lambda x: x != F.lit(""))


def piece_matches(piece: Column, patterns: Sequence[str]) -> Column:
    cond = None
    for p in patterns:
        c = piece.rlike(anywhere(p))
        cond = c if cond is None else (cond | c)
    return cond


def last_matching_piece(parts: Column, patterns: Sequence[str]) -> Column:
    """The last piece in which one of ``patterns`` occurs; NULL when none does."""
    return F.try_element_at(F.filter(parts, lambda x: piece_matches(x, patterns)), F.lit(-1))
