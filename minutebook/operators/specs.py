"""Parsing of rollup specs: comma-separated ``type:function:attribute`` aggregation rules."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The attribute may contain colons, and whitespace isn't trimmed. The regex behaves the same in Python and Spark.
RULE_PATTERN = r"(?s)\A([^:]*):(sum|min|max):(.*)"
ERROR_PREFIX = "invalid rollup: "


class Rule(NamedTuple):
    """A rollup rule that aggregates ``attribute`` with ``function`` over events of ``type``."""

    type: str
    function: str
    attribute: str

    @property
    def measure(self) -> str:
        """The name suffix of the series this rule produces."""
        return f"{self.attribute}.{self.function}"


def parse_spec(spec: str) -> list[Rule]:
    """Parse a spec into its distinct rules. An empty spec has no rules, so only counts are rolled up."""
    rules = []
    for item in dict.fromkeys(spec.split(",")) if spec else ():
        match = re.match(RULE_PATTERN, item)
        if match is None:
            raise ValueError(ERROR_PREFIX + item)
        rules.append(Rule(*match.groups()))
    return rules


def get_spec_rules(specs: DataFrame, spec_name: str) -> list[Rule]:
    """Look up a spec in a table with ``spec_name`` and ``spec`` columns and return its rules."""
    spec_row = specs.filter(F.col("spec_name") == spec_name).first()
    if spec_row is None:
        raise ValueError(f"no rollup spec is named {spec_name!r}")
    return parse_spec(spec_row["spec"])


def parse_spec_table(specs: DataFrame) -> DataFrame:
    """Parse a table of specs into one row per distinct rule. A malformed spec yields one row with its first error."""
    items = (
        specs.filter(F.col("spec") != "")
        .select("spec_name", F.posexplode(F.split("spec", ",")).alias("index", "item"))
        .groupBy("spec_name", "item")
        .agg((F.min("index") + 1).alias("position"))
    )
    is_valid = F.col("item").rlike(RULE_PATTERN)
    fields = [
        F.when(is_valid, F.regexp_extract("item", RULE_PATTERN, group)).alias(name)
        for group, name in enumerate(Rule._fields, 1)
    ]
    error = F.when(~is_valid, F.concat(F.lit(ERROR_PREFIX), "item")).alias("error")
    first_error = F.min(F.when(~is_valid, F.col("position"))).over(
        Window.partitionBy("spec_name")
    )
    return (
        items.withColumn("first_error", first_error)
        .filter("first_error IS NULL OR position = first_error")
        .select("spec_name", "position", *fields, error)
    )
