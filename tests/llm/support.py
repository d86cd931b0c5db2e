"""Synthetic documents and the edge-case rows that every corpus operator must handle."""

import random
from collections import Counter

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "start",
    "end",
    "spans",
    "words",
    "lines",
    "count",
    "first",
    "digest",
    "shard",
    "label",
    "a.b",
    "c d",
)


def generate_prose(seed, n_words):
    """Generate deterministic synthetic sentences. Texts from different seeds share only stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if index % 3 == 1
            else "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(3, 7)))
        )
        for index in range(n_words)
    ]
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def edge_case_documents():
    """Return (id, text) pairs covering nulls, blanks, a very long text, a duplicate row and an id with two texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "Two WORDS"),
        (905, "ÀB\u00a0c 漢字 🙂 x\x00y"),
        (None, generate_prose("no id", 60)),
        (None, None),
        (906, generate_prose("twice", 60)),
        (906, generate_prose("twice", 60)),
        (907, generate_prose("first text", 60)),
        (907, generate_prose("second text", 60)),
        (-908, generate_prose("long", 60_000)),
    ]


def create_test_df(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS``, each set to its own name."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], f"{schema}, {extra_schema}"
    ).coalesce(3)


def count_rows_by(df, *columns):
    """Count the rows of ``df`` for each distinct combination of ``columns``."""
    return Counter(tuple(row) for row in df.selectExpr(*columns).collect())


def assert_columns_preserved(rows):
    """Assert that collected ``rows`` retain the ``CONFLICTING_COLUMNS`` values set by :func:`create_test_df`."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def read_documents(tables):
    """Read the ``documents`` table as (id, text) pairs."""
    return [(row["doc_id"], row["text"]) for row in tables.rows("documents")]
