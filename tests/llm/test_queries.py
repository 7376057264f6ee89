"""Tests for the named queries on the stored tables, checked against SQL, pure Python and held-out labels."""

import hashlib
import re
import zlib

import duckdb
import pandas as pd
import pytest

from ambit.llm import queries, queries_sql
from tests.llm.support import words
from tests.llm.test_bpe import tiktoken_encoder
from tests.support import assert_same_rows, arrow_to_tuples


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def beside_documents(spark, typical_dir):
    def run_and_join(query):
        docs = pd.read_parquet(f"{typical_dir}/documents.parquet")
        joined = docs.merge(
            query(spark, typical_dir).toArrow().to_pandas(), on="doc_id", validate="1:1"
        )
        assert len(joined) == len(docs)
        return joined

    return run_and_join


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, queries_sql.QUALITY_FILTER_SQL),
        (queries.line_dedup, queries_sql.BOILERPLATE_REMOVAL_SQL),
        (queries.jaccard_join, queries_sql.JACCARD_CLUSTERS_SQL),
    ],
    ids=["quality", "lines", "classes"],
)
def test_query_matches_reference_sql(spark, typical_dir, query, sql):
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{typical_dir}/documents.parquet'"
    )
    expected = connection.sql(sql)
    actual = query(spark, typical_dir).toArrow()

    assert actual.column_names == expected.columns
    assert_same_rows(arrow_to_tuples(actual), expected.fetchall())


def test_forty_shards_are_balanced_by_byte_size(beside_documents):
    actual = beside_documents(queries.kd_tree_shards)
    shards = actual.groupby("shard")

    assert actual.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in actual.text
    ]
    assert actual["size"].tolist() == [len(text.encode()) + 16 for text in actual.text]
    assert (
        list(shards.groups) == list(range(40))
        and (shards.slot.max() + 1 == shards.slot.nunique()).all()
    )
    assert (shards["size"].sum() - actual["size"].sum() / 40).abs().max() <= actual[
        "size"
    ].max()


def test_secret_digests_match_full_text_regex_scan(beside_documents):
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{6,}""",
        "access": "AKIA[A-Z0-9]{16,}",
        "hex": "[0-9a-f]{24,}",
    }
    actual = beside_documents(queries.secret_scan)

    assert actual.n_assign.sum() > 0
    for row in actual.itertuples():
        spans = sorted(
            (*m.span(), kind)
            for kind, pattern in patterns.items()
            for m in re.finditer(pattern, row.text)
        )
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row.base_sha256 == digest(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(row.spans.split(","))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_each_source_is_within_half_a_document_of_its_target(beside_documents):
    actual = beside_documents(queries.source_mix)
    sources = actual.groupby("source")

    assert actual["size"].tolist() == [len(words(text)) for text in actual.text]
    assert sources.target.first().sum() == pytest.approx(actual["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
    assert (actual.taken <= 3 * actual["size"]).all()


def test_language_id_is_accurate_on_held_out_documents(beside_documents):
    actual = beside_documents(queries.language_id)

    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[
        actual.held_out
    ].mean() >= 0.98 and actual.score.between(0, 1).all()


def test_token_digests_match_tiktoken(beside_documents):
    encode = tiktoken_encoder(queries.load_multilingual_vocabulary())

    for row in beside_documents(queries.bpe_round_trip).itertuples():
        ids = encode(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            digest(",".join(map(str, ids))),
        )
        assert row.decoded_sha256 == digest(row.text)


def test_conversations_round_trip_through_chat_format(spark, typical_dir):
    turns = pd.read_parquet(f"{typical_dir}/conversations.parquet")
    # Append all turns again as a single conversation that is too long for one segment.
    turns = pd.concat(
        [turns, turns.assign(conv_id=-5, turn=range(len(turns)))]
    ).sort_values("turn")

    actual = arrow_to_tuples(
        queries.compute_chat_digests(spark.createDataFrame(turns)).toArrow()
    )

    for row, (conv_id, chat) in zip(actual, turns.groupby("conv_id"), strict=True):
        transcript = "".join(chat.role + "\n" + chat.text + "\n")
        assistant_text = "".join(chat.text[chat.role == "assistant"])
        assert row[:5] == (
            conv_id,
            len(chat),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )
        assert row[5] > len(transcript)
