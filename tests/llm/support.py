"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "a\x00b",
    "ünï cödé 😀 İ   字",
]
# Column names the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    *(
        "_fields",
        "_point",
        "_node",
        "_axis",
        "_cut",
        "_start",
        "_range",
        "_lane",
        "_lanes",
        "_key",
        "_group",
    ),
    *(
        "_doc",
        "_quota",
        "_site",
        "_common",
        "_digest",
        "_identity",
        "_place",
        "node",
        "count",
        "id",
        "a.b",
    ),
    *("_word", "_bits", "linked", "stays"),
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words, vocab_size=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_documents(spark, texts, sources=None, ids=None, langs=None):
    nulls = [None] * len(texts)
    rows = zip(ids or range(len(texts)), texts, langs or nulls, sources or nulls)
    return table(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENT_SCHEMA
    )


def with_colliding_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS}
        | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def assert_colliding_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def run_concurrently(*jobs):
    """Run callables concurrently and return their results. Sequential small Spark jobs leave most cores idle."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda job: job(), jobs))


def degrees_and_components(adjacency):
    """Return each node's degree and connected component (lowest reachable index) from an adjacency matrix."""
    adjacency = np.array(adjacency, bool)
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(adjacency))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(adjacency)).min(axis=1),
            labels,
        )
    return list(zip((adjacency.sum(axis=1) - 1).tolist(), labels.tolist()))
