"""All addresses, numbers and tokens in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from minutebook.llm.pii.boosting import BoostedTrees
from minutebook.llm.pii.detector import PiiModel, find_pii
from minutebook.llm.pii.examples import generate_synthetic_examples
from minutebook.llm.plans import personal_data_spans
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    with_edge_case_rows,
)
from tests.support.frames import collect_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.default(spark)


def test_base_spans_match_reference_without_python_udfs(spark, tmp_path):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        ")",
        "😀",
        "é",
        "\n",
        "0",
        "1.2",
        "255.",
        "256",
        "007.",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "+378282246310005",
        "10.0.0.1",
        "x",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    documents(spark, list(enumerate([*texts, None, ""]))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = personal_data_spans(spark, str(tmp_path))
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    for row, text in zip(
        collect_rows(result_df.orderBy("doc_id")), [*texts, None, ""], strict=True
    ):
        expected = find_reference_spans(text)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(s.startswith(kind) for s in expected) for kind in REFERENCE_DETECTORS
        ]
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected


def test_redacts_pii_based_on_format_and_context(spark, model):
    non_pii_texts = [
        "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 for the fix.",
        "Your order 4929173650284413 left on 2024-03-17 at 12:45:10.",
        "It has 1500000000 bytes, in version 10.0.19045.300, from 1990-2005.",
        "a" * 200_000,
        "7" * 200_000,
        "1 " * 100_000,
    ]
    cases = {
        "😀 Write to jo.doe@mail.example or jo [at] mail [dot] example.": "😀 Write to [EMAIL] or [EMAIL].",
        'token = "9fceb02d0ae598e95dc970b74767f19372d61af8"': 'token = "[SECRET]"',
        "﻿Call (212) 555-0142,﻿ ssn 000-12-3456": "﻿Call [PHONE],﻿ ssn [SSN]",
        "Pay with 4929173650284413 from 2001:db8::8a2e:370:7334": "Pay with [CARD] from [IP]",
        "IBAN DE00 1234 5678 9012 3456 78.": "IBAN [IBAN].",
        "+378282246310005": "[PHONE]",
        "é 10.0.0.1, " * 5000: "é [IP], " * 5000,
    }
    rows = with_edge_case_rows([*cases, *non_pii_texts])
    actual = collect_and_check_passthrough(
        find_pii(documents(spark, rows).withColumn("pii_spans", F.lit(0)), model)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["redacted_text"] == cases.get(row["text"], row["text"])
        assert bool(row["pii_spans"]) == (row["text"] in cases)


def test_precision_and_recall_on_holdout_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, 5000).join(
        generate_synthetic_examples(spark).select("text"), "text", "left_anti"
    )
    true_spans = set()
    predicted_spans = set()
    model_spans = set()
    for row in collect_rows(find_pii(holdout_df.withColumn("doc_id", F.lit(0)), model)):
        true_spans |= {
            (row["text"], span["start"], span["end"]) for span in row["spans"]
        }
        predicted_spans |= {
            (row["text"], span["start"], span["end"]) for span in row["pii_spans"]
        }
        model_spans |= {
            (row["text"], span["start"], span["end"])
            for span in row["pii_spans"]
            if not span["base"]
        }
    assert len(true_spans & predicted_spans) > 0.97 * len(true_spans)
    # Base spans are rule-based and always kept (even an order number that passes the Luhn check),
    # so measure precision only on the spans added by the model.
    assert len(true_spans & model_spans) > 0.97 * len(model_spans)


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(1).integers(0, 80, (600, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 1] > 50)
    trees = BoostedTrees.fit(features, labels, rounds=10)
    assert ((trees.margins(features) > 0) == labels).all()
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    assert [
        row[0] for row in features_df.select(trees.margin("features")).collect()
    ] == pytest.approx(trees.margins(features))
