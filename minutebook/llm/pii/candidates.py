"""Regex-based generators of candidate PII spans. They are tuned for recall, and their spans may overlap."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_BEFORE, _AFTER = 32, 16


def extract_digits(match: Column) -> Column:
    """Strip all non-digit characters from a match."""
    return F.regexp_replace(match, "[^0-9]+", "")


def is_card_number(match: Column) -> Column:
    """Return whether a match has 12 to 19 digits that pass the Luhn check."""
    digits = F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted_digits = F.transform(digits, lambda digit, index: digit * (1 + index % 2))
    checksum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
    )
    return F.when(
        F.length(extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _has_phone_length(match: Column) -> Column:
    return F.length(extract_digits(match)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of ``kind`` from the leftmost non-overlapping matches of ``pattern``.

    ``trigger`` is a cheap prefilter that lets most texts skip the full search; it must match within every match of
    ``pattern``. Matches that pass ``is_certain`` are *base* spans, which are accepted regardless of the model.
    """

    name: str
    kind: str
    trigger: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "dotted_quad",
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
    ),
    CandidateGenerator(
        "digit_run", "card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", is_card_number
    ),
    CandidateGenerator(
        "plus_number", "phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length
    ),
    CandidateGenerator(
        "loose_email",
        "email",
        r"[@(\[]",
        r"(?iU)(?<![\w.+-])[\w.+-]++ ?(?:@|[(\[]at[)\]]) ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]++)++",
    ),
    CandidateGenerator(
        "colon_groups",
        "ip",
        ":",
        r"(?<![\w:])(?=:{0,2}\p{XDigit})\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+",
    ),
    CandidateGenerator(
        "card_groups",
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "ten_digit_phone",
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "trunk_phone",
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\(0[0-9]{1,4}\)|0[0-9])(?:[ ./-]?[0-9]){6,12}(?![0-9])",
    ),
    CandidateGenerator(
        "nine_digits",
        "ssn",
        "[0-9]",
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "account",
        "iban",
        "[0-9]",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    ),
    CandidateGenerator(
        "long_token", "secret", "[0-9]", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"
    ),
)


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Find candidate spans in rows of ``key`` and ``text``. The result is partitioned by key.

    Each row has the ``generator`` index, ``kind``, ``start`` and ``end`` offsets in code points, the ``match``, the
    context ``before`` and ``after`` it, and a ``base`` span flag. Rows with the same key must have the same text.
    """
    triggers = list(
        dict.fromkeys(generator.trigger for generator in CANDIDATE_GENERATORS)
    )
    with_triggers = texts.withColumn(
        "triggered", F.array(*(F.col("text").rlike(trigger) for trigger in triggers))
    )
    split_exprs = [
        F.when(
            F.col("triggered")[triggers.index(g.trigger)], _split_on_matches(g.pattern)
        )
        for g in CANDIDATE_GENERATORS
    ]
    segment_arrays = with_triggers.select(
        "key", F.posexplode(F.array(*split_exprs)).alias("generator", "pieces")
    )
    segments = segment_arrays.select(
        "key", "generator", F.posexplode_outer("pieces").alias("turn", "piece")
    )
    gap = F.col("piece.gap")
    with_context = segments.filter(F.col("turn").isNotNull()).select(
        "key",
        "generator",
        "turn",
        "piece.match",
        (F.length(gap) + F.length("piece.match")).alias("advance"),
        F.right(gap, F.lit(_BEFORE)).alias("before"),
        F.left(gap, F.lit(_AFTER)).alias("opening"),
    )
    # Spark has no function for the offset of each match, so take a running sum of the gap and match lengths.
    window = Window.partitionBy("key", "generator").orderBy("turn")
    spans = with_context.repartition("key").distinct()
    spans = spans.withColumns(
        {"end": F.sum("advance").over(window), "after": F.lead("opening").over(window)}
    )
    match = F.col("match")
    generator_index = F.col("generator")
    base_checks = (
        F.when(generator_index == i, g.is_certain(match))
        for i, g in enumerate(CANDIDATE_GENERATORS)
        if g.is_certain
    )
    return spans.filter(match.isNotNull()).select(
        "key",
        "generator",
        F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            generator_index
        ].alias("kind"),
        (F.col("end") - F.length(match)).alias("start"),
        "end",
        "match",
        "before",
        "after",
        F.coalesce(*base_checks, F.lit(False)).alias("base"),
    )


def _split_on_matches(pattern: str) -> Column:
    """Split ``text`` into pairs of a ``gap`` and the following ``match``, which is null in the last pair.

    Returns null if nothing matches.
    """
    gaps = F.split("text", pattern)
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    return F.when(
        F.col("text").rlike(pattern),
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")),
    )
