"""Tests for streaming jobs across micro-batches and restarts. All input rows and lines are synthetic."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from ambit.operators.clustering.grid_summary import max_summary_cells
from ambit.operators.spatial.points import filter_valid_points
from ambit.plans import streams
from ambit.sources.lines import open_lines
from ambit.sources.store import Store
from ambit.sources.tables import SCHEMAS, table_path
from ambit.streaming import points as point_streams
from ambit.streaming import retail as retail_streams
from ambit.streaming.runner import StreamJob
from tests import brute_force
from tests.support import (
    center_table,
    write_lines,
    list_queries,
    collect_sorted,
    sale_line,
    session_settings,
    table,
    make_clustered_points,
    arrow_to_tuples,
)

SALES_SCHEMA = "product_id string, customer_id bigint, quantity bigint, invoice_ts timestamp_ntz, loaded_ts timestamp_ntz"
POINT_SCHEMA = "point_id bigint, vec array<double>, seen timestamp_ntz"


def make_timestamp(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


@pytest.fixture
def after_two_stops(stop_before_commit, monkeypatch):
    """Return a runner that fails the same batch before and just after its commit, then restarts the job to catch up."""
    original_process = StreamJob.process

    def process_then_fail(*args):
        original_process(*args)
        raise RuntimeError("stopped by the test")

    def run_with_restarts(job):
        with stop_before_commit():
            job.catch_up()
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StreamJob, "process", process_then_fail)
            job.catch_up()
        return job.catch_up()

    return run_with_restarts


class ParquetStreamSource:
    """A streaming source backed by a Parquet directory that tests append to."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def add(self, rows):
        table(self.spark, rows, self.schema).write.mode("append").parquet(self.folder)


@pytest.fixture(scope="module")
def backlog_dir(odd_dir, tmp_path_factory):
    """Split each edge-case table round-robin into two Parquet files, so each raw file's rows are also split."""
    data_dir = tmp_path_factory.mktemp("backlog")
    for name in SCHEMAS:
        arrow_table = pq.read_table(table_path(odd_dir, name))
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                arrow_table.take(np.arange(part, len(arrow_table), 2)),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


@pytest.mark.parametrize("name", list_queries(streams))
def test_backlog_in_bounded_batches_matches_single_batch(
    spark, result_of, odd_dir, backlog_dir, monkeypatch, name
):
    expected = arrow_to_tuples(result_of(getattr(streams, name), odd_dir))
    original_process = StreamJob.process
    batch_ids = []
    monkeypatch.setattr(
        StreamJob,
        "process",
        lambda job, batch_df, batch_id: batch_ids.append(batch_id)
        or original_process(job, batch_df, batch_id),
    )

    with session_settings(spark, {"spark.ambit.batch_bytes": "1"}):
        assert (
            arrow_to_tuples(getattr(streams, name)(spark, backlog_dir).toArrow())
            == expected
        )
    assert batch_ids == [0, 1]


def test_ingest_loads_each_line_exactly_once(spark, inbox, output, after_two_stops):
    job = retail_streams.ingest_stream(open_lines(spark, inbox).stream(), output)
    write_lines(inbox, "1.csv", [sale_line("a", 1), sale_line("a", 1), "junk"])
    job.catch_up()
    write_lines(inbox, "2.csv", ["", sale_line("b", 2)])

    store = after_two_stops(job)

    assert collect_sorted(store.read("transactions"), "product_id", "line_no") == [
        ("a", 0),
        ("a", 1),
        ("b", 1),
    ]
    assert collect_sorted(store.read("quarantine"), "line", "line_no") == [
        ("", 0),
        ("junk", 2),
    ]


def test_popularity_deduplicates_product_customer_pairs_regardless_of_lateness(
    spark, inbox, output, after_two_stops
):
    source = ParquetStreamSource(spark, inbox, SALES_SCHEMA)
    job = retail_streams.popularity_stream(source.stream, output)
    source.add(
        [
            ("a", 1, 1, make_timestamp(9)),
            ("b", 1, 1, None),
            ("c", 1, 1, make_timestamp(1)),
        ]
    )
    job.catch_up()
    source.add(
        [
            ("a", 2, 1, make_timestamp(2)),
            ("a", 2, 1, make_timestamp(3)),
            ("c", 1, 1, make_timestamp(5)),
            ("d", 1, -1, make_timestamp(5)),
        ]
    )
    after_two_stops(job)
    source.add([("a", 1, 1, make_timestamp(1)), ("a", 2, 1, None)])

    assert collect_sorted(job.catch_up().read("popularity")) == [
        ("a", 2, make_timestamp(9)),
        ("b", 1, None),
        ("c", 1, make_timestamp(5)),
    ]


def test_new_leaderboard_entry_counts_customers_from_earlier_batches(
    spark, inbox, output
):
    def await_leaderboard():
        query.processAllAvailable()
        return collect_sorted(
            Store(spark, output).read("leaderboard"), "product_id", "popularity"
        )

    write_lines(
        inbox,
        "1.csv",
        [
            sale_line("a", 1),
            sale_line("a", 2),
            sale_line("b", 1),
            sale_line("b", 2),
            sale_line("b", 9, "Other"),
        ],
    )
    query = retail_streams.leaderboard_stream(
        open_lines(spark, inbox).stream(), 1, "Land", output
    ).start("1 second")
    try:
        assert await_leaderboard() == [("a", 2)]
        write_lines(inbox, ".arriving", [sale_line("a", 1), sale_line("b", 3)])
        (inbox / ".arriving").rename(inbox / "2.csv")
        assert await_leaderboard() == [("b", 3)]
    finally:
        query.stop()


def test_lateness_depends_only_on_row_timestamps(spark, inbox, output, after_two_stops):
    source = ParquetStreamSource(spark, inbox, SALES_SCHEMA)
    job = retail_streams.daily_popularity_stream(source.stream, output)
    source.add(
        [
            ("a", 1, 1, make_timestamp(1), make_timestamp(1)),
            ("a", 7, 1, make_timestamp(30), make_timestamp(1)),
        ]
    )
    job.catch_up()
    source.add(
        [
            ("a", 1, 1, make_timestamp(1, 5), make_timestamp(2)),
            ("a", 2, 1, make_timestamp(1), make_timestamp(4)),
            *[("b", 3, 1, make_timestamp(1), make_timestamp(4, 0, 1))] * 2,
        ]
    )

    store = after_two_stops(job)

    first_date = make_timestamp(1).date()
    last_date = make_timestamp(30).date()
    assert collect_sorted(store.read("daily")) == [
        (first_date, "a", 2, 0),
        (first_date, "b", 0, 2),
        (last_date, "a", 1, 0),
    ]
    assert collect_sorted(store.read("late"), "product_id", "customer_id") == [
        ("b", 3),
        ("b", 3),
    ]


def test_late_point_is_counted_in_its_event_time_window(
    spark, inbox, output, after_two_stops
):
    source = ParquetStreamSource(spark, inbox, POINT_SCHEMA)
    job = point_streams.center_load_stream(
        filter_valid_points(source.stream, 1),
        center_table(spark, [0, 10]),
        "seen",
        output,
    )
    source.add(
        [
            (0, [3.0], make_timestamp(1, 8, 5)),
            (1, [9.0], make_timestamp(20)),
            (2, [1.0], None),
        ]
    )
    job.catch_up()
    source.add([(3, [1.0], make_timestamp(1, 8, 59)), (4, None, make_timestamp(1, 8))])

    assert collect_sorted(after_two_stops(job).read("load")) == [
        (make_timestamp(1, 8), 0, 2, 3.0),
        (make_timestamp(20), 1, 1, 1.0),
    ]


def test_each_alert_is_emitted_exactly_once(
    spark, any_plan, inbox, output, after_two_stops
):
    source = ParquetStreamSource(spark, inbox, POINT_SCHEMA)
    centers_df = center_table(spark, [0, 10, 20, 30])
    job = point_streams.outlier_alert_stream(
        filter_valid_points(source.stream, 1), centers_df, 2.0, output
    )
    source.add([(0, [2.0]), (1, [5.0])])
    job.catch_up()
    source.add([(2, [33.0]), (3, [11.0])])

    alerts_df = after_two_stops(job).read("alerts")

    assert collect_sorted(alerts_df, "point_id", "center_rank", "distance") == [
        (1, 0, 5.0),
        (2, 3, 3.0),
    ]


def test_each_file_is_summarized_exactly_once(spark, inbox, output, after_two_stops):
    job = point_streams.file_coreset_stream(open_lines(spark, inbox), 4, 2, output)
    write_lines(inbox, "1.csv", make_clustered_points(1, 50))
    job.catch_up()
    write_lines(inbox, "2.csv", make_clustered_points(2, 50))
    write_lines(inbox, "3.csv", ["x,y"])

    coreset_rows = collect_sorted(
        after_two_stops(job).read("picks"),
        "file_name",
        "pick_rank",
        "line_no",
        "weight",
        "radius",
    )

    first_coreset, second_coreset = (
        brute_force.coresets(make_clustered_points(seed, 50), [0] * 50, 4)
        for seed in (1, 2)
    )
    assert [row[2:] for row in coreset_rows] == first_coreset + second_coreset


@pytest.mark.parametrize(
    "order", [1, -1], ids=["small scales first", "large scales first"]
)
def test_kcenter_stream_meets_approximation_bound_as_scale_changes(
    spark, inbox, output, after_two_stops, order
):
    rng = np.random.default_rng(3)
    source = ParquetStreamSource(spark, inbox, POINT_SCHEMA)
    batches = [
        [0.5],
        rng.uniform(0, 1e-3, 300),
        rng.uniform(0, 20, 300),
        [*rng.uniform(500, 520, 300), 1e9],
    ]
    job = point_streams.kcenter_stream(
        filter_valid_points(source.stream, 1), 2, 1, output
    )
    ingested_coords = []
    for batch_id, batch in enumerate(batches[::order]):
        source.add(
            [
                (point_id, [float(x)])
                for point_id, x in enumerate(batch, len(ingested_coords))
            ]
        )
        ingested_coords.extend(batch)
        store = after_two_stops(job) if batch_id == 1 else job.catch_up()
        assert store.read("summary").count() <= max_summary_cells(2, 1, 1)

    points = np.array(ingested_coords)[:, None]
    center_ids, n_points = zip(
        *collect_sorted(store.read("centers"), "point_id", "n_points")
    )
    assert n_points == (len(ingested_coords), len(ingested_coords))
    # Covering two intervals of length 20 requires a radius of nearly 10.
    assert brute_force.objective(points, points[list(center_ids)], 1) <= 4 * 9.5
