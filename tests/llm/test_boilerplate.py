"""Tests for per-site boilerplate removal. All pages and URLs are synthetic."""

from pyspark.sql import functions as F

from ambit.llm.boilerplate import drop_boilerplate, extract_host
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import physical_plan, collect_sorted, table


def test_drops_line_only_when_its_page_frequency_exceeds_ratio(spark, any_plan):
    pages = [
        ("small", "menu\nnews\n\nmenu", "news\n"),
        ("small", "menu", ""),
        ("small", "menu \n\nsport", "menu \n\nsport"),
        *[("half", "menu\nstays", "menu\nstays"), ("half", None, None)] * 2,
        ("lone", "menu\nmenu\nmenu", "menu\nmenu\nmenu"),
        *[("twice", "same page", "same page")] * 2,
        (None, "same line\nfirst page", "first page"),
        (None, "same line\nsecond page", "second page"),
        *[
            ("even", text, text)
            for text in ("menu\nnews", "menu\nsport", "weather", None)
        ],
    ]
    hosts, texts, expected = map(list, zip(*pages))

    docs = with_colliding_columns(make_documents(spark, texts, hosts))
    actual = (
        drop_boilerplate(docs, F.col("source"), ratio=0.5, least_pages=2)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in actual] == expected
    assert [(row.n_lines, row.n_dropped) for row in actual[:5]] == [
        (4, 2),
        (1, 1),
        (3, 0),
        (2, 0),
        (0, 0),
    ]
    assert_colliding_columns_preserved(actual)


def test_handles_long_pages_edge_case_texts_and_empty_input(spark):
    shared = "\n".join(f"line {n}" for n in range(60_000))
    first = random_text(1, 60_000)
    last = random_text(2, 60_000)
    near_duplicates = [f"first\n{shared}", f"{shared}\nlast"]
    texts = [
        *near_duplicates,
        f"{first}\n{shared}",
        f"{shared}\n{last}",
        *EDGE_CASE_TEXTS,
    ]
    hosts = ["mirror" if text in near_duplicates else None for text in texts]

    cleaned = drop_boilerplate(
        make_documents(spark, texts, hosts), F.col("source"), least_pages=2
    )

    assert collect_sorted(cleaned, "doc_id", "text") == list(
        enumerate([*near_duplicates, first, last, *EDGE_CASE_TEXTS])
    )
    assert drop_boilerplate(make_documents(spark, []), F.col("source")).collect() == []


def test_drops_template_even_when_it_dominates_every_page(spark):
    template = "\n".join(random_text(n, 30) for n in range(7))
    bodies = [random_text(100 + n, 80) for n in range(10)]

    cleaned = drop_boilerplate(
        make_documents(spark, [f"{template}\n{body}" for body in bodies]),
        F.col("source"),
    )

    assert collect_sorted(cleaned, "doc_id", "text") == list(enumerate(bodies))


def test_ratio_applies_to_every_repeated_line_of_small_host(spark):
    bodies = [random_text(n, 40) for n in range(48)]
    bodies += [bodies[-1], f"{bodies[-1]}\nan added line"]
    texts = [
        f"{body}\nAll rights reserved." if n < 2 else body
        for n, body in enumerate(bodies)
    ]

    cleaned = drop_boilerplate(make_documents(spark, texts), F.col("source"))

    assert collect_sorted(cleaned, "doc_id", "text") == list(enumerate(bodies))


def test_extracts_host_from_url(spark):
    urls = table(
        spark,
        enumerate(["https://News.Example.org:80/a?b", "no url", None]),
        "n int, url string",
    )
    assert collect_sorted(urls, "n", extract_host("url")) == [
        (0, "news.example.org"),
        (1, None),
        (2, None),
    ]


def test_avoids_text_shuffle_and_python_udfs_with_few_hosts(spark, typical_dir):
    plan = physical_plan(
        drop_boilerplate(
            spark.read.parquet(f"{typical_dir}/documents.parquet"), F.col("source")
        )
    )
    assert "Python" not in plan and "Exchange hashpartitioning" not in plan
