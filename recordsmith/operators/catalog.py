"""Rule catalogue: validation and the in-memory rule pack compiled into expressions.

A rule pack is configuration, not data: a few hundred rows at most that turn
into Column expressions on the driver. It is validated with Spark itself
(``try_reflect`` compiles each pattern with ``java.util.regex.Pattern``, the
engine that later evaluates it), and loading refuses to start when any rule
has a problem.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.operators.columns import FieldColumns


def capture_group_count(pattern: F.Column) -> F.Column:
    """Number of capturing groups in a Java regular expression, read from its text.

    Quoted sections (``\\Q...\\E``), escaped characters and character classes
    are removed first; what remains counts ``(`` not followed by ``?``, plus
    named groups ``(?<name>``.
    """
    unquoted = F.regexp_replace(pattern, r"\\Q.*?(?:\\E|$)", "")
    unescaped = F.regexp_replace(unquoted, r"\\.", "")
    no_classes = F.regexp_replace(unescaped, r"\[\^?\]?[^\]]*\]", "")
    return F.size(F.regexp_extract_all(no_classes, F.lit(r"\((?!\?)|\(\?<[A-Za-z]"), F.lit(0))).cast("int")


def check_rule_catalog(rules: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per rule: whether its pattern compiles, its group count and its first problem.

    problem is null for a usable rule, else the first of: bad_pattern,
    unknown_field, no_groups (extract without a capture group), missing_label
    (label rule without label), bad_source (expand rule whose source is not a
    composite field, i.e. a field with a split pattern).
    """
    known = fields.select(F.col("field").alias("_known_field")).distinct()
    composites = (fields.filter(F.col("split").isNotNull())
                  .select(F.col("field").alias("_composite")).distinct())
    valid = F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern)").isNotNull() & F.col("pattern").isNotNull()
    checked = (rules
               .join(known, rules["field"] == known["_known_field"], "left")
               .join(composites, rules["source"] == composites["_composite"], "left")
               .select("rule_id", "field", "kind", "label", "source", "_known_field", "_composite",
                       valid.alias("valid"), F.col("pattern")))
    n_groups = F.when(F.col("valid"), capture_group_count(F.col("pattern")))
    problem = (F.when(~F.col("valid"), "bad_pattern")
               .when(F.col("_known_field").isNull(), "unknown_field")
               .when((F.col("kind") == "extract") & (n_groups == 0), "no_groups")
               .when((F.col("kind") == "label") & F.col("label").isNull(), "missing_label")
               .when((F.col("kind") == "expand") & F.col("_composite").isNull(), "bad_source"))
    return checked.select("rule_id", "valid", n_groups.alias("n_groups"), problem.alias("problem"))


@dataclass(frozen=True)
class FieldSpec:
    name: str
    position: int
    group: str | None
    required: bool
    passthrough: bool
    key_spec: bool
    split: str | None


@dataclass(frozen=True)
class ExtractRule:
    rule_id: int
    seq: int
    pattern: str
    n_groups: int


@dataclass(frozen=True)
class LabelRule:
    rule_id: int
    seq: int
    label: str
    pattern: str


@dataclass(frozen=True)
class ExpandRule:
    rule_id: int
    seq: int
    source: str
    pattern: str


@dataclass(frozen=True)
class RulePack:
    """Everything a category's cleaning needs to know, loaded from two catalogue tables."""

    fields: tuple[FieldSpec, ...]
    extract: dict[str, tuple[ExtractRule, ...]] = field(default_factory=dict)
    labels: dict[str, tuple[LabelRule, ...]] = field(default_factory=dict)
    expand: dict[str, tuple[ExpandRule, ...]] = field(default_factory=dict)
    min_key_specs: int = 2

    @property
    def cols(self) -> FieldColumns:
        """Working column names for this pack's fields."""
        return FieldColumns(self.consumed)

    @property
    def by_name(self) -> dict[str, FieldSpec]:
        return {f.name: f for f in self.fields}

    @property
    def composites(self) -> tuple[FieldSpec, ...]:
        """Composite fields in expansion order (by position; rule sources only)."""
        sources = {r.source for rules in self.expand.values() for r in rules}
        return tuple(f for f in self.fields if f.split is not None and f.name in sources)

    @property
    def output_fields(self) -> tuple[FieldSpec, ...]:
        """Leaves of the cleaned record, in position order (composites excluded)."""
        return tuple(f for f in self.fields if f.split is None)

    @property
    def rule_fields(self) -> tuple[str, ...]:
        """Fields resolved by rules: those with extract or label rules, in position order."""
        return tuple(f.name for f in self.fields if f.name in self.extract or f.name in self.labels)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.required)

    @property
    def passthrough(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.passthrough)

    @property
    def key_specs(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.key_spec)

    @property
    def groups(self) -> dict[str, tuple[str, ...]]:
        out: dict[str, list[str]] = {}
        for f in self.output_fields:
            if f.group:
                out.setdefault(f.group, []).append(f.name)
        return {g: tuple(v) for g, v in out.items()}

    @property
    def top_level(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.output_fields if not f.group)

    @property
    def consumed(self) -> tuple[str, ...]:
        """Every raw key the cleaning reads: output leaves and composites."""
        return tuple(f.name for f in self.fields)

    def extract_rules(self, name: str) -> list[tuple[int, str, int]]:
        return [(r.seq, r.pattern, r.n_groups) for r in self.extract.get(name, ())]

    def label_rules(self, name: str) -> list[tuple[int, str, str]]:
        return [(r.seq, r.label, r.pattern) for r in self.labels.get(name, ())]

    def expand_patterns(self, name: str, source: str) -> list[str]:
        return [r.pattern for r in self.expand.get(name, ()) if r.source == source]


class RuleCatalogError(ValueError):
    """Raised when a rule catalogue has rules that cannot be used."""


def load_rule_pack(rules: DataFrame, fields: DataFrame, min_key_specs: int = 2) -> RulePack:
    """Validate the catalogue with :func:`check_rule_catalog` and build the rule pack.

    Refuses to start when any rule has a problem, naming the offending rules.
    """
    checks = check_rule_catalog(rules, fields)
    joined = rules.join(checks, "rule_id")
    rule_rows = joined.collect()
    field_rows = fields.collect()
    bad = [(r["rule_id"], r["problem"]) for r in rule_rows if r["problem"] is not None]
    if bad:
        raise RuleCatalogError("unusable rules: " + ", ".join(f"{i} ({p})" for i, p in sorted(bad)))
    return build_rule_pack(
        [r.asDict() for r in rule_rows], [f.asDict() for f in field_rows], min_key_specs)


def build_rule_pack(rule_rows: list[dict], field_rows: list[dict], min_key_specs: int = 2) -> RulePack:
    """Build a rule pack from plain rows (rules must carry ``n_groups`` for extract rules)."""
    specs = tuple(sorted(
        (FieldSpec(f["field"], int(f["position"]), f.get("grp"), bool(f.get("required")),
                   bool(f.get("passthrough")), bool(f.get("key_spec")), f.get("split"))
         for f in field_rows), key=lambda s: (s.position, s.name)))
    extract: dict[str, list[ExtractRule]] = {}
    labels: dict[str, list[LabelRule]] = {}
    expand: dict[str, list[ExpandRule]] = {}
    for r in rule_rows:
        kind = r["kind"]
        if kind == "extract":
            extract.setdefault(r["field"], []).append(
                ExtractRule(int(r["rule_id"]), int(r["seq"]), r["pattern"], int(r["n_groups"])))
        elif kind == "label":
            labels.setdefault(r["field"], []).append(
                LabelRule(int(r["rule_id"]), int(r["seq"]), r["label"], r["pattern"]))
        elif kind == "expand":
            expand.setdefault(r["field"], []).append(
                ExpandRule(int(r["rule_id"]), int(r["seq"]), r["source"], r["pattern"]))

    def frozen(d):
        return {k: tuple(sorted(v, key=lambda x: (x.seq, x.rule_id))) for k, v in d.items()}

    return RulePack(specs, frozen(extract), frozen(labels), frozen(expand), min_key_specs)
