"""Names of the working columns the cleaning stages pass along.

Each stage keeps one flat column per field rather than one struct per stage.
Catalyst inlines struct-field accesses into their consumers, so a struct
carrier would copy every expensive expression (variant lookups, regex chains)
into each place that reads it; flat columns keep each one computed once.
Field names are mapped to positions, so any catalogue name is a safe column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPE, RAW, EXPANDED, NORMALIZED = "_t", "_r", "_x", "_n"
KINDS = "_kinds"  # one column for all fields: the JSON types of a message whose members are not all strings


class FieldColumns:
    """Maps field names of one rule pack to working column names."""

    def __init__(self, names: Sequence[str]):
        self.names = tuple(names)
        self.index = {n: i for i, n in enumerate(self.names)}

    def name(self, stage: str, field: str) -> str:
        return f"{stage}{self.index[field]}"

    def col(self, stage: str, field: str) -> Column:
        return F.col(self.name(stage, field))

    def type(self, field: str) -> Column:
        return self.col(TYPE, field)

    def raw(self, field: str) -> Column:
        return self.col(RAW, field)

    def expanded(self, field: str) -> Column:
        return self.col(EXPANDED, field)

    def norm(self, field: str) -> Column:
        return self.col(NORMALIZED, field)

    def stage_columns(self, stage: str) -> list[str]:
        return [self.name(stage, n) for n in self.names]
