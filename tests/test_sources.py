"""Tests for text file reading, line parsing and table storage. All input lines are synthetic."""

import datetime as dt
import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ambit.scratch import cached, checkpointed, new_scratch_path, get_scratch_dir
from ambit.sources.coordinates import parse_points, read_points
from ambit.sources.lines import open_lines
from ambit.sources.store import Store
from ambit.sources.transactions import FIELDS, parse_transactions
from tests.support import checkpoints_of, collect_sorted, session_settings, table


def lines(spark, texts):
    return table(spark, enumerate(texts), "line_no bigint, line string")


def test_lines_are_numbered_across_file_splits(spark, any_plan, tmp_path):
    lines_by_file = {
        "b c.txt": [f"line {n}" if n % 7 else "" for n in range(300)],
        "a.txt": ["only"],
    }
    for name, texts in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(texts).encode())
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress(b"packed\n"))

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        with checkpoints_of(spark) as checkpoints:
            numbered_df = open_lines(spark, tmp_path).lines()
        actual = collect_sorted(numbered_df)

    assert not any("line" in columns for columns in checkpoints)
    with pytest.raises(Exception, match="changed while it was read"):
        collect_sorted(numbered_df, "line_no")
    assert [row[1:] for row in actual] == [
        (0, "only"),
        *enumerate(lines_by_file["b c.txt"]),
        (0, "packed"),
    ]


def test_parse_transactions_returns_typed_fields(spark):
    parsed_df = parse_transactions(
        lines(spark, ["R1, 10A ,MUG,-007,2024-02-29 23:59:59,1e1,+5,Land ,extra"])
    )
    assert collect_sorted(parsed_df, *FIELDS, "accepted") == [
        (
            "R1",
            " 10A ",
            "MUG",
            -7,
            dt.datetime(2024, 2, 29, 23, 59, 59),
            10.0,
            5,
            "Land ",
            True,
        )
    ]


@pytest.mark.parametrize(
    ("field", "spellings"),
    [
        ("quantity", ["", " 7", "7.0", "7L", "7\n", "٧", "9223372036854775808"]),
        (
            "invoice_ts",
            [
                "2025-02-29 00:00:00",
                "2025-01-01 24:00:00",
                "2025-1-1 00:00:00",
                "2025-01-01",
            ],
        ),
        (
            "unit_price",
            ["", ".", "1e", "1e999", "NaN", "Infinity", "1.5f", "0x1p3", "1.5 "],
        ),
    ],
)
def test_malformed_field_is_null_without_affecting_other_fields(
    spark, field, spellings
):
    valid_record = dict(
        zip(FIELDS, ["1", "a", "MUG", "2", "2025-01-01 00:00:00", "1.5", "3", "Land"])
    )
    parsed_df = parse_transactions(
        lines(
            spark,
            [",".join((valid_record | {field: text}).values()) for text in spellings],
        )
    )

    for row in parsed_df.collect():
        assert [name for name in FIELDS if row[name] is None] == [field]
        assert row.accepted == (field != "quantity")


def test_parse_points_assigns_status_to_each_line(spark):
    expected = {
        " 1 , -.5e1 ,,": ("ok", [1.0, -5.0]),
        "1.,+2": ("ok", [1.0, 2.0]),
        "": ("blank", None),
        "  ,,": ("blank", None),
        "1,2, ": ("bad_number", None),
        ",1,2": ("bad_number", None),
        "1,1e999": ("bad_number", None),
        "1,\t2": ("bad_number", None),
        "x,y,z": ("bad_number", None),
        "1": ("wrong_dimension", None),
        "1," * 5000: ("wrong_dimension", None),
    }
    parsed_df = parse_points(lines(spark, expected))
    assert {row.line: (row.status, row.vec) for row in parsed_df.collect()} == expected


def test_points_round_trip_through_text(spark, tmp_path):
    points = [[0.1 + 0.2, 5e-324, -1.7976931348623157e308], [1 / 3, -0.0, 1e22]]
    (tmp_path / "b.txt").write_text(",".join(map(repr, points[1])))
    (tmp_path / "a.txt").write_text(f"x,y,z\n{','.join(map(repr, points[0]))}\n")

    assert collect_sorted(read_points(spark, tmp_path)) == [
        (1, points[0]),
        (2, points[1]),
    ]


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    with Store(spark, tmp_path).commit(step=1) as store:
        store.append("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.commit(step=2):
        store.append("numbers", spark.range(2, 4))
        store.replace("others", spark.range(1))
        raise KeyboardInterrupt

    for reader in (store, Store(spark, tmp_path)):
        assert (list(reader), reader.notes) == (["numbers"], {"step": 1})
        assert collect_sorted(reader.read("numbers")) == [(0,), (1,)]


def test_write_outside_commit_is_rejected(spark, tmp_path):
    with pytest.raises(RuntimeError, match="commit"):
        Store(spark, tmp_path).append("numbers", spark.range(2))


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    with first_writer.commit(writer=1):
        pass
    with pytest.raises(FileExistsError), second_writer.commit(writer=2):
        pass
    assert Store(spark, tmp_path).notes == {"writer": 1}


def test_replace_preserves_existing_snapshots_and_unrelated_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with Store(spark, tmp_path).commit() as store:
        store.replace("numbers", spark.range(2))
    snapshot_df = store.read("numbers")
    with store.commit():
        store.replace("numbers", spark.range(5, 6))

    assert collect_sorted(store.read("numbers")) == [(5,)]
    assert collect_sorted(snapshot_df) == [(0,), (1,)]
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_repeated_upserts_keep_totals_correct_and_file_count_bounded(spark, tmp_path):
    store = Store(spark, tmp_path)
    for step in range(20):
        with store.commit():
            updates_df = table(
                spark, [(-1, 1), (step, 1)], "key int, n bigint"
            ).coalesce(1)
            store.accumulate("counts", updates_df, ["key"], {"n": "sum"})

    assert collect_sorted(store.read("counts")) == [
        (-1, 20),
        *((step, 1) for step in range(20)),
    ]
    assert len(store.read("counts").inputFiles()) < 10


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    scratch_dir = get_scratch_dir(spark)
    assert scratch_dir == spark.conf.get("spark.checkpoint.dir", scratch_dir).rstrip(
        "/"
    )
    assert new_scratch_path(spark, "x").startswith(scratch_dir) and new_scratch_path(
        spark, "x"
    ) != new_scratch_path(spark, "x")
    assert b"ReliableCheckpointRDD" in checkpointed(spark.range(3)).rdd.toDebugString()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(7).where(F.col("id") > 2)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
