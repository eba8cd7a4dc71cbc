"""URL parsing and manually defined allow/block rules."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
    ),
    *(
        "co.in",
        "co.jp",
        "co.kr",
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
    ),
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host followed by the path prefix."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased.

    The result is empty if the URL is null or has no ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, without the query or fragment. The result is empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the matching rule with the longest name, or null. Block rules win ties."""
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def domain_and_suffix(
    host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> tuple[Column, Column]:
    """Extract a host's registered domain and public suffix, ignoring any userinfo, port or trailing dot.

    For an IP address, the domain is the address itself and the suffix is empty.
    """
    hostname = F.regexp_replace(host, r"(?s)\A.*@|\.?(?::[0-9]*)?\z", "")
    is_ip_address = hostname.rlike(r"\A(?:[0-9.]+|\[.*\])\z")
    max_labels = max((suffix.count(".") + 1 for suffix in suffixes), default=1)
    match_lengths = (
        F.when(F.substring_index(hostname, ".", -n).isin(*suffixes), n)
        for n in range(max_labels, 1, -1)
    )
    num_labels = F.coalesce(*match_lengths, F.lit(1))
    domain, suffix = (
        F.call_function("substring_index", hostname, F.lit("."), -n)
        for n in (num_labels + 1, num_labels)
    )
    return F.when(is_ip_address, hostname).otherwise(domain), F.when(
        is_ip_address, ""
    ).otherwise(suffix)
