"""Match text against a table of literal prefixes, for series listings and subscription filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.literals import typed_literal
from minutebook.functions.messages import message_attribute
from minutebook.functions.series import aggregation_name_column
from minutebook.operators.requests import read_time
from minutebook.schemas import CUSTOMER_ATTRIBUTE, SOURCE_ATTRIBUTE, TYPE_ATTRIBUTE

_SALT_BUCKETS = 32


def prefix_join(
    rows: DataFrame, text: Column, prefixes: DataFrame, prefix: Column
) -> DataFrame:
    """Join each row to the ``prefixes`` that its ``text`` starts with.

    A ``startswith`` condition would require a nested loop join. Truncating the text to each distinct
    prefix length makes it an equi-join. Only those lengths are collected to the driver.
    A short prefix may match every row, so rows are salted by their text and prefixes are replicated per salt.
    """
    lengths = sorted(
        length for (length,) in prefixes.select(F.length(prefix)).distinct().collect()
    )
    salted_rows = (
        rows.withColumn("_length", F.explode(typed_literal(lengths, "array<int>")))
        .filter(F.col("_length") <= F.length(text))
        .withColumn("_prefix", F.left(text, F.col("_length")))
        .withColumn("_lane", F.pmod(F.hash(text), F.lit(_SALT_BUCKETS)))
    )
    keyed_prefixes = prefixes.withColumns(
        {"_prefix": prefix, "_length": F.length(prefix)}
    )
    replicated_prefixes = keyed_prefixes.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted_rows.join(replicated_prefixes, ["_prefix", "_length", "_lane"]).drop(
        "_prefix", "_length", "_lane"
    )


def find_matching_series(rows: DataFrame, listing_requests: DataFrame) -> DataFrame:
    """Return the series matching each requested ``name_prefix``, as of the latest request for that prefix."""
    prefixes = listing_requests.groupBy("name_prefix").agg(
        read_time(F.max("requested_at")).alias("read_ts")
    )
    series = rows.groupBy("name").agg(F.min("insert_ts").alias("first_written"))
    matches = prefix_join(series, F.col("name"), prefixes, F.col("name_prefix"))
    visible = matches.filter(F.col("first_written") <= F.col("read_ts"))
    return visible.select(
        "name_prefix",
        "name",
        aggregation_name_column().alias("aggregate_function"),
        "read_ts",
    )


def route_messages(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each message once per ``subscription`` whose filters match its attributes; payloads aren't read.

    A null filter always matches, while a missing attribute fails any prefix or equality filter.
    """
    event_type, source, customer = map(
        message_attribute, (TYPE_ATTRIBUTE, SOURCE_ATTRIBUTE, CUSTOMER_ATTRIBUTE)
    )
    empty = F.lit("")
    matches = prefix_join(
        messages,
        F.coalesce(event_type, empty),
        subscriptions,
        F.coalesce("type_prefix", empty),
    )
    conditions = {
        "type_prefix": event_type.isNotNull(),
        "source": F.col("source") == source,
        "customer": F.col("customer") == customer,
        "has_customer": F.col("has_customer") == customer.isNotNull(),
    }
    for column, condition in conditions.items():
        matches = matches.filter(F.col(column).isNull() | condition)
    return matches.select("subscription", *messages.columns)
