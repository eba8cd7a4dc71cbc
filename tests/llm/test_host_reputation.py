"""All hosts in this file are synthetic test data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from minutebook.llm.host_reputation import (
    beta_quantiles,
    label_pages_by_content,
    host_reputations,
    classify_urls,
)
from minutebook.llm.plans import url_verdicts
from minutebook.llm.urls import ALLOW, UrlRule, domain_and_suffix
from tests.llm.support import collect_and_check_passthrough, generate_text, table
from tests.support.frames import collect_rows, collect_sorted_tuples


def make_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/{n}", n < num_bad)
        for host, (num_bad, num_pages) in counts.items()
        for n in range(num_pages)
    ]
    return table(
        spark,
        [*rows, (None, None), ("http://good1.fair.test/", None)],
        "url string, bad boolean",
    )


def test_verdict_uses_longest_matching_rule_and_falls_back_to_reputation(
    spark, tmp_path
):
    cases = {
        "http://a.net/": ("a.net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "HTTPS://WWW.Example.NET/en/Ä?q=/x#y": (
            "www.example.net",
            "/en/Ä",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://example.com/de/1?u=http://a.org/fr/": (
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://Ä.org#/fr/": ("Ä.org", "", None, "allow"),
        "://spam.org/fr/\n": ("spam.org", "/fr/\n", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        (n, url, f"<script>{'x = 1; ' * 99}</script><p>{generate_text(n, 80)}</p>")
        for n, url in enumerate([*cases] * 3)
    ]
    rows += [
        (None, "http://spam.org/", html)
        for html in [*["<p>buy now</p>" * 50] * 30, None, "", "<" * 100_000]
    ]
    table(spark, rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        (page_id, *cases.get(url, ("spam.org", "/", None, "block")))
        for page_id, url, _ in rows
    ]
    actual = collect_sorted_tuples(
        url_verdicts(spark, str(tmp_path)), "page_id", "host", "path", "rule", "verdict"
    )
    assert Counter(actual) == Counter(expected)


def test_only_unclosed_scripts_styles_and_comments_hide_remaining_content(spark):
    # The spam text is synthetic test data.
    clean_text = generate_text("page", 80)
    spam = "buy now " * 200
    prefixes = [
        "<h1>Home",
        "<title>Home",
        "<footer>",
        "<nav-bar>Home</nav-bar>",
        "<style-box>",
        "<h1>" * 50_000,
    ]
    prefixes += [
        f"<nav>{spam}</nav >",
        f"<script>{spam}</SCRIPT\n>",
        f"<nav id=a>{spam}<nav>{spam}</nav>{spam}</nav>",
    ]
    expected = {
        f"{prefix}<p>{clean_text}</p>": False
        for prefix in [*prefixes, f"<footer>{'<b>buy</b>' * 50_000}</footer>"]
    }
    expected |= {
        f"<h1>Home<p>{clean_text}</p><h1>{spam}</h1>": False,
        f"<p>{clean_text}</p><h1>Offers<p>{spam}</p>": True,
    }
    expected |= {
        f"{prefix}{clean_text}": None
        for prefix in ("<script>", "<style media=all>", "<!--")
    }
    pages_df = table(
        spark,
        [(str(n), html) for n, html in enumerate(expected)],
        "url string, html string",
    )
    actual = {
        int(row["url"]): row["bad"]
        for row in collect_rows(label_pages_by_content(pages_df))
    }
    assert actual == dict(enumerate(expected.values()))


def get_verdicts_by_url(spark, urls, extra_counts):
    counts = {
        f"good{n}.{domain}.test": (n % 3, 30)
        for n in range(8)
        for domain in ("fair", "fine", "nice")
    }
    counts |= {f"bad{n}.farm.test": (30 - n % 3, 30) for n in range(8)} | extra_counts
    pages_df = table(
        spark, list(enumerate(urls)), "page_id long, url string"
    ).withColumn("host", F.lit("old"))
    classified_df = classify_urls(
        pages_df,
        make_outcomes_df(spark, counts),
        [UrlRule(ALLOW, "farm.test", "/about")],
    )
    return {
        row["url"]: row["verdict"]
        for row in collect_and_check_passthrough(classified_df)
    }


def test_hosts_with_few_samples_shrink_toward_domain_prior(spark):
    expected = {
        "http://unlucky.fair.test/": "allow",
        "http://new.farm.test/": "block",
        "http://new.farm.test/about": "allow",
        "http://never.seen.example/": "allow",
    }
    assert (
        get_verdicts_by_url(spark, expected, {"unlucky.fair.test": (1, 1)}) == expected
    )


def test_large_host_does_not_dominate_domain_prior(spark):
    expected = {
        "http://huge.fine.test/": "block",
        "http://new.fine.test/": "allow",
        "http://good1.fine.test/": "allow",
    }
    assert (
        get_verdicts_by_url(spark, expected, {"huge.fine.test": (2900, 3000)})
        == expected
    )


def test_posteriors_have_lower_error_than_raw_rates_and_calibrated_bounds(spark):
    rng, rates = np.random.default_rng(1), {}
    for domain, domain_mean in enumerate(rng.beta(2, 5, 60)):
        rates |= {
            f"h{n}.d{domain}.test": rate
            for n, rate in enumerate(
                rng.beta(20 * domain_mean, 20 - 20 * domain_mean, 10)
            )
        }
    counts = {host: (int(rng.binomial(8, rate)), 8) for host, rate in rates.items()}
    reputations = [
        row
        for row in collect_rows(host_reputations(make_outcomes_df(spark, counts)))
        if row["host"] in rates
    ]
    true_rates = np.array([rates[row["host"]] for row in reputations])
    posterior_rates, bad_counts, lower_bounds = (
        np.array([row[name] for row in reputations])
        for name in ("bad_rate", "n_bad", "bad_rate_bound")
    )
    assert np.mean((posterior_rates - true_rates) ** 2) < 0.45 * np.mean(
        (bad_counts / 8 - true_rates) ** 2
    )
    assert 0.9 < np.mean(true_rates > lower_bounds) < 0.99


def test_beta_quantiles_match_closed_forms_and_samples():
    shapes = np.array([0.001, 0.3, 1, 7, 1e5])
    assert beta_quantiles(shapes, np.ones(5), 0.05) == pytest.approx(
        0.05 ** (1 / shapes), abs=1e-3
    )
    assert beta_quantiles(np.ones(5), shapes, 0.05) == pytest.approx(
        1 - 0.95 ** (1 / shapes), abs=1e-3
    )
    empirical_quantile = np.quantile(
        np.random.default_rng(1).beta(30.5, 12.0, 400_000), 0.05
    )
    assert beta_quantiles(np.array([30.5]), np.array([12.0]), 0.05) == pytest.approx(
        [empirical_quantile], abs=1e-3
    )


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("", "", ""),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("me@www.shop.test.:8080", "shop.test", "test"),
    ]
    hosts_df = spark.createDataFrame([row[:1] for row in expected], "host string")
    domain, suffix = domain_and_suffix(F.col("host"))
    assert (
        collect_sorted_tuples(
            hosts_df.select("host", domain.alias("domain"), suffix.alias("suffix"))
        )
        == expected
    )
