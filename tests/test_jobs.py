"""File-based tests for batch job reruns, failure recovery and incremental loads. All data is synthetic."""

import gzip
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ambit.jobs import cluster_tables, ingest, popularity_tables
from ambit.jobs.clustering_report import direct_report, two_round_report
from ambit.jobs.retail_report import retail_report
from ambit.sources.lines import LINE_SCHEMA
from ambit.sources.store import Store
from tests import brute_force
from tests.support import (
    write_lines,
    point_table,
    collect_sorted,
    sale_line,
    table,
    make_clustered_points,
)

SALES_SCHEMA = "product_id string, customer_id bigint, quantity bigint, country string"


@pytest.mark.parametrize(
    "line", ["header,line", sale_line("a", "guest"), sale_line("a", 1, country="")]
)
def test_strict_report_fails_on_relevant_malformed_line(spark, inbox, line):
    write_lines(inbox, "day.csv", [sale_line("a", 1), line])

    with pytest.raises(Exception, match="unreadable line .* in .*day.csv"):
        retail_report(spark, inbox, 2, 1, "Land")
    report = retail_report(spark, inbox, 2, 1, "Land", skip_unreadable=True)
    assert (report.n_rows, report.n_pairs) == (2, 1)


def test_strict_report_ignores_errors_in_filtered_out_rows(spark, inbox):
    write_lines(
        inbox,
        "day.csv",
        [
            sale_line("a", 1),
            sale_line("a", "", quantity=-1),
            sale_line("a", "", country="Other"),
        ],
    )
    assert collect_sorted(retail_report(spark, inbox, 2, 1, "Land").table()) == [
        ("a", 1, 1, 3, 1)
    ]


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (retail_report, ("unread", 0, 1, "all")),
        (retail_report, ("unread", 1, -1, "all")),
        (retail_report, ("unread", 1, 1, None)),
        (retail_report, (None, 1, 1, "all")),
        (direct_report, ("unread", 0, 1)),
        (direct_report, ("unread", 1, -1)),
        (direct_report, (None, 1, 1)),
        (two_round_report, ("unread", 1, 1, 0)),
        (two_round_report, ("unread", None, 1, 1)),
    ],
)
def test_reports_reject_invalid_arguments_before_reading(spark, job, arguments):
    with pytest.raises(ValueError):
        job(spark, *arguments)


def test_transactions_are_ingested_exactly_once(
    spark, inbox, output, stop_before_commit
):
    write_lines(inbox, "1.csv", [sale_line("a", 1), "junk", sale_line("a", 1)])
    ingest.ingest_transactions(spark, inbox, output)
    write_lines(
        inbox,
        "1.csv",
        [sale_line("a", 1), "junk", sale_line("a", 1), sale_line("b", 2)],
    )
    write_lines(inbox, "2.csv", [sale_line("c", 3)])
    with stop_before_commit():
        ingest.ingest_transactions(spark, inbox, output)

    for _ in range(2):
        store = ingest.ingest_transactions(spark, inbox, output)
        assert collect_sorted(store.read("transactions"), "product_id", "line_no") == [
            ("a", 0),
            ("a", 2),
            ("b", 3),
            ("c", 0),
        ]
        [(file_name, line_no, line)] = collect_sorted(store.read("quarantine"))
        assert file_name.endswith("/1.csv") and (line_no, line) == (1, "junk")


@pytest.mark.parametrize("job", [ingest.ingest_transactions, ingest.ingest_points])
def test_rejects_replaced_file_regardless_of_length(spark, inbox, output, job):
    write_lines(inbox, "1.csv", ["1,1", "2,2"])
    job(spark, inbox, output)
    ingested_files = collect_sorted(Store(spark, output).read("files"))

    for n_lines in range(4):
        write_lines(inbox, "1.csv", ["1,1", "8,8", "9,9"][:n_lines])
        with pytest.raises(
            ValueError, match="1.csv no longer begins with its loaded lines"
        ):
            job(spark, inbox, output)
    assert collect_sorted(Store(spark, output).read("files")) == ingested_files


def test_incremental_point_ingest_preserves_ids_and_dimension(spark, inbox, output):
    write_lines(inbox, "b.csv", ["x,y", "1,2"])
    ingest.ingest_points(spark, inbox, output)
    write_lines(inbox, "a.csv", ["1,2,3", "4,5,6", "7,8"])

    for _ in range(2):
        store = ingest.ingest_points(spark, inbox, output)
        assert collect_sorted(store.read("points"), "point_id", "vec") == [
            (1, [1.0, 2.0]),
            (4, [7.0, 8.0]),
        ]
        assert collect_sorted(
            store.read("quarantine"), "point_id", "status", "line"
        ) == [
            (0, "bad_number", "x,y"),
            (2, "wrong_dimension", "1,2,3"),
            (3, "wrong_dimension", "4,5,6"),
        ]
    with pytest.raises(ValueError, match="dimension"):
        ingest.ingest_points(spark, inbox, output, dimension=3)


def test_upsert_is_atomic_and_idempotent(
    spark, any_plan, inbox, output, stop_before_commit
):
    popularity_tables.upsert_purchases(
        table(spark, [("a", 1), ("a", 2), ("b", 1)], SALES_SCHEMA), output
    )
    write_lines(
        inbox,
        "1.csv",
        [
            sale_line("a", 2),
            sale_line("a", "003"),
            sale_line("a", 3),
            sale_line("b", 1),
            sale_line("c", 1),
            "junk",
        ],
    )
    with stop_before_commit():
        popularity_tables.upsert_transaction_files(spark, inbox, output)
    assert collect_sorted(Store(spark, output).read("popularity")) == [
        ("a", 2),
        ("b", 1),
    ]

    first_run = collect_sorted(
        popularity_tables.upsert_transaction_files(spark, inbox, output)
    )
    rerun = collect_sorted(
        popularity_tables.upsert_transaction_files(spark, inbox, output)
    )

    assert first_run == [
        ("a", 2, 1, 3, "updated"),
        ("b", 1, 0, 1, "unchanged"),
        ("c", 0, 1, 1, "inserted"),
    ]
    assert rerun == [
        ("a", 3, 0, 3, "unchanged"),
        ("b", 1, 0, 1, "unchanged"),
        ("c", 1, 0, 1, "unchanged"),
    ]
    assert collect_sorted(Store(spark, output).read("pairs")) == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]


def test_listings_are_partitioned_by_country_and_overwritten_on_rerun(spark, output):
    countries = ["Land", "land", "Land ", "", "a/b=c", "Å", "x" * 400]
    popularity_tables.publish_country_listings(
        table(spark, [("old", 1, 1, "Gone")], SALES_SCHEMA), output
    )
    sales_df = table(
        spark,
        [(f"p{n}", n, 1, country) for n, country in enumerate(countries)],
        SALES_SCHEMA,
    )

    store = popularity_tables.publish_country_listings(sales_df, output)

    assert popularity_tables.read_country_listing(store, "Gone").isEmpty()
    for n, country in enumerate(countries):
        listing = popularity_tables.read_country_listing(store, country)
        assert collect_sorted(listing, "country", "product_id") == [(country, f"p{n}")]
    assert store.read("listings").select(F.input_file_name()).distinct().count() == len(
        countries
    )


def test_points_are_partitioned_by_bucket(spark, output):
    points_df = cluster_tables.write_bucketed_points(
        point_table(spark, [1, 2, np.nan, 4]), 2, output
    ).read("points")
    actual = collect_sorted(
        points_df, "point_id", F.regexp_extract(F.input_file_name(), r"bucket=(\d+)", 1)
    )
    assert actual == [(0, "0"), (1, "1"), (3, "1")]


def test_labelling_resumes_after_last_committed_table(
    spark, output, stop_before_commit, monkeypatch
):
    points = make_clustered_points(1, 120)
    points_df = point_table(spark, points)
    with stop_before_commit(2):
        cluster_tables.cluster_and_label(points_df, 3, 2, 4, output)
    assert list(Store(spark, output)) == ["coreset"]

    monkeypatch.setattr(cluster_tables, "weighted_coreset", None)
    store = cluster_tables.cluster_and_label(points_df, 3, 2, 4, output)

    center_ids = np.array(brute_force.two_round(points, np.arange(120) % 4, 3, 2).rows)
    ranks, distances = brute_force.nearest(points, points[center_ids])
    assert collect_sorted(store.read("centers"), "center_rank", "point_id") == list(
        enumerate(center_ids)
    )
    assert collect_sorted(store.read("labels")) == list(
        zip(
            range(120),
            ranks,
            center_ids[ranks],
            distances,
            brute_force.outlier_flags(distances, 2),
        )
    )
    with pytest.raises(ValueError, match="k=3"):
        cluster_tables.cluster_and_label(points_df, 4, 2, 4, output)
    with pytest.raises(ValueError, match="source="):
        cluster_tables.cluster_and_label(
            point_table(spark, points + 1), 3, 2, 4, output
        )


def test_refresh_summarizes_only_new_and_replaced_files(spark, inbox, output):
    points_by_file = {
        "b b.csv": make_clustered_points(1, 60),
        "c.csv": make_clustered_points(2, 60),
        "d.csv": make_clustered_points(3, 60),
    }
    for name, points in points_by_file.items():
        write_lines(inbox, name, points)
    cluster_tables.refresh_centers(spark, inbox, 3, 2, output, 2)
    for name, points in {
        "a.csv": make_clustered_points(4, 30),
        "b b.csv": make_clustered_points(5, 40),
        "c.csv": np.zeros((0, 2)),
    }.items():
        points_by_file[name] = points
        write_lines(inbox, name, points)

    for _ in range(2):
        store = cluster_tables.refresh_centers(spark, inbox, 3, 2, output, 2)

    assert (store.notes["refresh"], store.notes["files_summarized"]) == (2, 3)
    points = np.concatenate([points_by_file[name] for name in sorted(points_by_file)])
    expected = brute_force.two_round(
        points,
        [name for name in sorted(points_by_file) for _ in points_by_file[name]],
        3,
        2,
    )
    assert collect_sorted(store.read("centers"), "center_rank", "vec", "n_picks") == [
        (rank, points[row].tolist(), expected.n_picks)
        for rank, row in enumerate(expected.rows)
    ]


def corrupt_preserving_size_and_mtime(path):
    """Corrupt a file so that reading it fails, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("folder", ["texts", "lines.parquet"])
def test_reruns_do_not_open_unchanged_files(spark, tmp_path, folder):
    inbox = tmp_path / folder
    inbox.mkdir()
    for name, line in [("old", "0,0"), ("recent", "5,5")]:
        path = inbox / f"{name}.gz"
        if folder == "texts":
            path.write_bytes(gzip.compress(line.encode()))
        else:
            pq.write_table(
                pa.table({"file_name": [name], "line_no": [0], "line": [line]}), path
            )
        center_store = cluster_tables.refresh_centers(
            spark, inbox, 2, 0, tmp_path / "centers", 2
        )
        point_store = ingest.ingest_points(spark, inbox, tmp_path / "points")
        corrupt_preserving_size_and_mtime(path)

    assert (
        collect_sorted(center_store.read("centers"), "vec")
        == collect_sorted(point_store.read("points"), "vec")
        == [([0, 0],), ([5, 5],)]
    )


def test_refresh_detects_changed_file_in_line_table(spark, tmp_path, output):
    for batch_id, line in enumerate(["5,5", "6,6"]):
        path = str(tmp_path / f"{batch_id}.parquet")
        table(spark, [("a", 0, "0,0"), ("b", 0, line)], LINE_SCHEMA).write.parquet(path)
        store = cluster_tables.refresh_centers(spark, path, 2, 0, output, 2)

    assert store.notes["files_summarized"] == 1
    assert collect_sorted(store.read("centers"), "file_name", "vec") == [
        ("a", [0.0, 0.0]),
        ("b", [6.0, 6.0]),
    ]
