"""Annotated training examples for the default PII model. All values are randomly generated; none is real PII."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.literals import typed_literal
from minutebook.llm.pii.features import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, UNITS

# Format placeholders: each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

# Formats that count as PII unless preceded by a non-PII keyword.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~~.~~~~@~~~~~~.~~~",
        "~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~~(at)~~~~~.~~",
        "~~~~## @ ~~~~~.~~~",
        "~~é~~@~~~ü~~.~~",
    ),
    "ip": (
        "1##.##.1#.##",
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2%%%:%%%::%%:%%%%",
        "fe80::%%%%:%%%:%%%%:%%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
        "(0##) #### ####",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "^^## #### #### #### #### ##",
        "^^####################",
        "^^## ^^^^ #### #### #### ##",
    ),
    "secret": (
        "~~_~~~~_**********#*************",
        "~~~_******************#*****************",
    ),
}
# Formats that count as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_FORMATS = {
    "card": ("###############", "#############", "###################"),
    "phone": ("##########", "### ### ####", "0##########"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "#" + "*" * 23,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    ),
}
# Hard negatives that resemble PII: dates, times, amounts, versions, product codes and slugs.
_NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "0#.0#.20##",
        "0#/1#/19##",
        "20##-0#-2# 1#:##:##",
        "1#:##:##",
        "19##-20##",
        "19## 19## 20## 20##",
    ),
    *(
        "##",
        "####",
        "######",
        "########",
        "# ### ### ###",
        "0." + "#" * 15,
        "+#.##",
        "+## ###",
        "## ## ## ## ## ##",
    ),
    *(
        "0000 0000 0000 0000",
        "1#.0.1####.###",
        "#.##.3##.#",
        "~~~~~@#.##.#",
        "978-#-###-#####-#",
        "978##########",
    ),
    *(
        "~~~~-~~~-~~~~~~~-~~~~-20##",
        "~~~~~_~~~~~~~~_~~~~~~_#",
        "^^##^^^^^^^^",
        "%%:%%:%%",
    ),
)
_CUE_SEPARATORS = (" ", ": ", " is ", " number ", "=", ' = "', " no. ")
_VALUE_TERMINATORS = (" ", " ", ". ", ", ", '" ', "\n", ") ", "!! ")


def generate_synthetic_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate ``count`` rows, each with a ``text`` embedding two values in random words, and its PII ``spans``."""
    templates = typed_literal(
        _build_example_templates(),
        "array<struct<kind string, format string, cues array<string>, units array<string>>>",
    )
    slots = spark.range(count, numPartitions=1).withColumn(
        "slot", F.explode(F.lit([0, 1]))
    )
    sampled = slots.withColumn("case", _choose_by_hash(templates, "case")).select(
        "id", "slot", "case.*"
    )
    cue = F.concat(
        _choose_by_hash(F.col("cues"), "cue"), _choose_by_hash(_CUE_SEPARATORS, "link")
    )
    unit = F.concat(F.lit(" "), _choose_by_hash(F.col("units"), "unit"))
    parts = {
        "lead": F.concat_ws(
            "",
            _fill_placeholders(
                _choose_by_hash(
                    ("", "~~~ ", "~~~~~ ~~ ", "^~~~~~~, ~~~~ ~~~ "), "words"
                ),
                "lead",
            ),
            cue,
        ),
        "value": _fill_placeholders(F.col("format"), "value"),
        "tail": F.concat_ws("", unit, _choose_by_hash(_VALUE_TERMINATORS, "closing")),
    }
    phrase = F.struct(
        "slot", "kind", *(part.alias(name) for name, part in parts.items())
    )
    pairs = sampled.groupBy("id").agg(
        F.sort_array(F.collect_list(phrase)).alias("phrases")
    )
    first, second = (
        F.concat(*(F.col("phrases")[slot][name] for name in parts)) for slot in (0, 1)
    )

    def to_span(phrase: Column) -> Column:
        start = (phrase["slot"] * F.length(first) + F.length(phrase["lead"])).cast(
            "long"
        )
        end = start + F.length(phrase["value"])
        return F.struct(
            start.alias("start"), end.alias("end"), phrase["kind"].alias("kind")
        )

    text = F.concat(first, second)
    pii_phrases = F.filter("phrases", lambda phrase: phrase["kind"].isNotNull())
    augmented_text = F.when(F.col("id") % 8 == 0, F.upper(text)).otherwise(text)
    return pairs.select(
        augmented_text.alias("text"), F.transform(pii_phrases, to_span).alias("spans")
    )


def _build_example_templates() -> list[dict]:
    """Pair each format with its possible context words, setting ``kind`` where the value is PII in that context."""
    templates = []
    for formats_by_kind, is_unambiguous in (
        (_UNAMBIGUOUS_FORMATS, True),
        (_AMBIGUOUS_FORMATS, False),
    ):
        for kind, fmt in (
            (kind, fmt) for kind, formats in formats_by_kind.items() for fmt in formats
        ):
            without_context = {"kind": kind if is_unambiguous else None, "format": fmt}
            templates += [
                without_context,
                without_context,
                {"kind": kind, "format": fmt, "cues": CONTEXT_KEYWORDS[kind]},
            ]
            if kind not in ("email", "ip") and not fmt.startswith("+"):
                templates.append({"format": fmt, "cues": NON_PII_KEYWORDS})
            if set(fmt) <= set("# "):
                templates.append({"format": fmt, "units": UNITS})
    for fmt in _NON_PII_FORMATS:
        templates += [{"format": fmt}, {"format": fmt, "cues": NON_PII_KEYWORDS}]
    return templates


def _choose_by_hash(options: Column | Sequence[str], salt: str) -> Column:
    """Pick one of ``options`` deterministically by hashing the example id, slot and ``salt``."""
    options = options if isinstance(options, Column) else F.lit(list(options))
    return F.get(
        options,
        F.pmod(F.xxhash64("id", "slot", F.lit(salt)), F.array_size(options)).cast(
            "int"
        ),
    )


def _fill_placeholders(fmt: Column, salt: str) -> Column:
    """Replace each placeholder in ``fmt`` with a pseudorandom character from its alphabet."""
    alphabets = typed_literal(
        {key: list(alphabet) for key, alphabet in _ALPHABETS.items()},
        "map<string, array<string>>",
    )

    def fill(character: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            F.try_element_at(alphabets, character), F.array(character)
        )
        return alphabet[
            F.pmod(F.xxhash64("id", "slot", F.lit(salt), position), F.size(alphabet))
        ]

    return F.array_join(F.transform(F.split(fmt, ""), fill), "")
