"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

from tests.support import collect_rows

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "group",
    "key",
    "salt",
    "word",
    "bits",
    "digest",
    "label",
    "size",
    "leaks",
    "score",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00\x7f",
    "İstanbul ſ K",
    "😀" * 300,
    "a" * 5000,
    "— … 12 !!",
]


def documents(spark, rows, add_conflicting_columns=True):
    """Build a DataFrame from (doc_id, text) tuples or texts numbered from 0, adding conflicting columns by default."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    doc_ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).coalesce(2)
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if add_conflicting_columns
        ),
    )


def evaluate_on_texts(spark, texts, column_fn):
    """Apply a column function to each text and return the results in input order."""
    rows = collect_rows(
        documents(spark, texts).select("doc_id", column_fn("text").alias("result"))
    )
    return [row["result"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def kept(df):
    """Assert that all input columns are preserved and return the (doc_id, text) pairs in a deterministic order."""
    rows = collect_rows(df)
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return sorted(((row["doc_id"], row["text"]) for row in rows), key=repr)


def random_text(seed, num_words, alphabet="aeiounrstlkm"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def random_fragment_texts(fragments, num_texts, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(rng.sample(fragments, 8), k=rng.randrange(max_fragments)))
        for _ in range(num_texts)
    ]
