"""Model features for a candidate PII span: its generator, format and surrounding context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.llm.pii.candidates import (
    CANDIDATE_GENERATORS,
    extract_digits,
    is_card_number,
)

# Keywords that precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "address", "client", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "fax",
        "mobile",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "passwort"),
}
# Keywords that precede non-PII numbers and codes.
NON_PII_KEYWORDS = (
    *("order", "invoice", "tracking", "serial", "sku", "isbn", "ticket", "part"),
    *("version", "build", "commit", "checksum", "digest", "timestamp", "total"),
)
# Units that follow a quantity.
UNITS = ("bytes", "kg", "km", "ms", "usd", "eur", "people", "views")

_COUNT_PATTERNS = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    "[g-zG-Z]",
    " ",
    "-",
    r"\.",
    ":",
    r"[(\[]",
    "[_/]",
    "[0-9]+",
)
_YEAR = "(?:19|20)[0-9]{2}"
_SHAPE_PATTERNS = (
    r"\A\+",
    r"\A0",
    r"\A97[89]",
    rf"\A{_YEAR}[ ./-]",
    rf"[ ./-]{_YEAR}\z",
    "::",
    r"[a-zA-Z]\z",
)
_LEFT_CONTEXT_PATTERNS = (
    r"\p{Alnum}\z",
    r"\p{Alnum}[.,:/_-]\z",
    r"[0-9)] \z",
    r"[#$€£] ?\z",
    r"\+\z",
    r"""[=:] ?["']?\z""",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"\A\p{Alnum}",
    r"\A[.,:/_@-]\p{Alnum}",
    r"\A [0-9]",
    rf"(?i)\A ?(?:{'|'.join(UNITS)})\b",
)


def span_features() -> Column:
    """Build a feature array of small integers for each row of ``find_candidate_spans``."""
    match = F.col("match")
    before = F.col("before")
    after = F.col("after")
    has_kind_keyword = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _has_preceding_keyword(keywords))
            for kind, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    features = [
        *(F.col("generator") == index for index in range(len(CANDIDATE_GENERATORS))),
        F.length(match),
        *(F.regexp_count(match, F.lit(pattern)) for pattern in _COUNT_PATTERNS),
        *(
            F.length(F.regexp_extract(text, r"\A\W?(\w*)", 1))
            for text in (match, F.reverse(match))
        ),
        *(match.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        F.size(F.array_distinct(F.split(extract_digits(match), ""))) <= 2,
        is_card_number(match),
        *(before.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(after.rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
        has_kind_keyword,
        _has_preceding_keyword(
            tuple(
                keyword
                for keywords in CONTEXT_KEYWORDS.values()
                for keyword in keywords
            )
        ),
        _has_preceding_keyword(NON_PII_KEYWORDS),
    ]
    return F.array(*(feature.cast("int") for feature in features))


def _has_preceding_keyword(keywords: tuple[str, ...]) -> Column:
    """Check whether any of ``keywords`` appears in the last three words before the span."""
    return F.col("before").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
    )
