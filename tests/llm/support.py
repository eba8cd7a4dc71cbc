"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support.frames import make_df, collect_rows

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "data",
    "start",
    "end",
    "line",
    "root",
    "node",
    "salts",
    "bucket",
    "id",
    "page",
    "merit",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Ünï 😀 𝔘 x y\x00z \x1c",
    "﻿marked",
    None,
    "",
]


def generate_text(seed, num_words, words_per_line=None):
    """Generate seeded random words, split into lines of ``words_per_line`` if given."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def table(spark, rows, schema):
    """Create a three-partition DataFrame from ``rows`` and add the ``CONFLICTING_COLUMNS``."""
    df = make_df(spark, rows, StructType.fromDDL(schema)).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_rows(texts):
    """Assign IDs to ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text("reused", 70)),
        (None, generate_text("unnamed", 70)),
        (None, texts[1]),
    ]


def collect_and_check_passthrough(df):
    """Collect ``df``, asserting that the conflicting columns are unchanged and no internal columns remain."""
    rows = collect_rows(df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert not [name for name in df.columns if name.startswith("_")]
    return rows


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted((find(left), find(right)))
        parent[high] = low
    return {node: find(node) for node in parent}
