"""End-to-end tests for the corpus pipeline, using stored documents plus synthetic test cases."""

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from ambit.llm.queries import load_multilingual_vocabulary
from tests.llm.support import (
    assert_colliding_columns_preserved,
    run_concurrently,
    make_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted

FOOTER = "The footer of the site"


def test_each_stage_produces_expected_output(spark, data_root, tmp_path):
    stored = pd.read_parquet(data_root / "sf0.001" / "documents.parquet")
    original = " ".join(reversed(" ".join(stored.text[stored.lang == "en"]).split()))
    injected = {
        900: None,
        901: "",
        902: "1 + 2",
        903: FOOTER,
        904: original,
        905: original,
        906: f"{original} the end",
    }
    texts = [*(stored.text + f"\n{FOOTER}"), *injected.values(), original]
    sources = [*(["a", "b", None][n % 3] for n in range(len(stored))), *"a" * 8]
    docs = make_documents(
        spark,
        texts,
        sources,
        [*stored.doc_id, *injected, 904],
        [*stored.lang, *[None] * 8],
    )
    docs = with_colliding_columns(docs).withColumns(
        {name: F.lit("mine") for name in ("score", "size", "rest")}
    )
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))

    def collect_stage_outputs():
        df, outputs = docs, []
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, df, "unread").write.parquet(str(tmp_path / name))
            df = spark.read.parquet(str(tmp_path / name))
            outputs.append(df.collect())
        return outputs

    outputs, empty_result = run_concurrently(
        collect_stage_outputs,
        lambda: corpus_pipeline.run(spark, str(tmp_path)).collect(),
    )

    identified, cleaned, deduplicated, mixed, encoded = outputs
    assert [
        sorted(row.doc_id for row in rows if row.doc_id in injected)
        for rows in (identified, cleaned, deduplicated)
    ] == [
        [903, 904, 904, 905, 906],
        [904, 904, 905, 906],
        [904],
    ]
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text) and row.lang
        for row in cleaned
    )
    assert set(Counter(row.doc_id for row in mixed).values()) == {1, 2}
    assert {row.doc_id for row in mixed} < {row.doc_id for row in deduplicated}
    tokens = load_multilingual_vocabulary().tokens
    decoded = [
        (row.doc_id, b"".join(tokens[token_id] for token_id in row.token_ids).decode())
        for row in encoded
    ]
    assert sorted(decoded) == sorted((row.doc_id, row.text) for row in mixed)
    for rows in outputs[:-1]:
        assert list(rows[0].asDict()) == docs.columns and {
            rows[0][name] for name in docs.columns[-3:]
        } == {"mine"}
        assert_colliding_columns_preserved(rows)
    assert empty_result == []


def test_keeps_one_intact_document_when_duplicates_are_a_third_of_a_source(spark):
    def edit_word(text, n):
        tokens = text.split(" ")
        tokens[n * 15] += f"x{n}"
        return " ".join(tokens)

    exact_text, even_lines_text = (
        "\n".join(random_text(seed + n, 90) for n in range(5)) for seed in (10, 20)
    )
    uneven_lines_text = f"{random_text(30, 330)}\n{random_text(31, 120)}"
    duplicate_groups = [
        [exact_text] * 30,
        *(
            [text, *(edit_word(text, n) for n in range(29))]
            for text in (even_lines_text, uneven_lines_text)
        ),
    ]
    unique_groups = [
        [random_text(seed + n, 60) for n in range(60)] for seed in (100, 200, 300)
    ]
    bodies = [
        text
        for duplicates, unique_texts in zip(duplicate_groups, unique_groups)
        for text in duplicates + unique_texts
    ]
    docs = make_documents(
        spark,
        [f"{body}\n{FOOTER}" for body in bodies],
        [source for source in "abc" for _ in range(90)],
    )

    cleaned_df = corpus_pipeline.remove_boilerplate(spark, docs, "unread").checkpoint()
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(enumerate(bodies))

    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, cleaned_df, "unread"
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (n, body) for n, body in enumerate(bodies) if not 0 < n % 90 < 30
    ]
