"""Shared plan helpers: the dataset's reference time, home time zone, main tables and rollup configuration."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators.specs import Rule, get_spec_rules
from minutebook.sources.dataset import read_input

REFERENCE_TIME = datetime(2025, 1, 6, tzinfo=UTC)
# Midpoint of the week-long message backlog, where replays stop and resume.
MIDWEEK = datetime(2025, 1, 2, 12, tzinfo=UTC)
HOME_ZONE = "America/Denver"


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's event log, including duplicates."""
    return read_input(spark, data_dir, "event_log")


def read_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partial rows of the dataset's series."""
    return read_input(spark, data_dir, "intervals_minutes")


def read_configured_rules(
    spark: SparkSession, data_dir: str, spec_name: str = "live"
) -> list[Rule]:
    """Read the rules of the named rollup spec. Raise ``ValueError`` if the spec is missing or malformed."""
    return get_spec_rules(read_input(spark, data_dir, "rollup_specs"), spec_name)
