"""Tests for the command-line interface, using synthetic input files."""

import pytest

from ambit.cli import main
from tests.support import write_lines, point_table, sale_line

SALES = [
    sale_line("9", 1),
    sale_line("9", 2),
    sale_line("9", 2),
    sale_line("10", 1),
    sale_line("10", 3, "Other"),
    sale_line("10", 4, "Other"),
]
POINTS = ["0,0", "0,1", "20,0", "20, 1", "500,500", "not a point"]


@pytest.fixture
def run(spark, capsys):
    def run_job(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out.splitlines()

    return run_job


def test_retail_top(run, inbox):
    write_lines(inbox, "day.csv", SALES)
    assert run("retail", 4, 1, "all", inbox / "day.csv") == [
        "rows: 6",
        "product-customer pairs: 5",
        "place\tproduct_id\tpopularity",
        "1\t10\t3",
    ]


def test_retail_listing(run, inbox):
    write_lines(inbox, "day.csv", SALES)
    assert run("retail", 4, 0, "Land", inbox)[1:] == [
        "product-customer pairs: 3",
        *("place\tproduct_id\tpopularity_two_stage", "1\t10\t1", "2\t9\t2"),
        *("place\tproduct_id\tpopularity", "1\t10\t1", "2\t9\t2"),
    ]


@pytest.mark.parametrize(
    ("name", "complaint"),
    [("day.csv", "unreadable line"), ("other.csv", "does not exist")],
)
def test_failed_job_prints_error(run, capsys, inbox, name, complaint):
    write_lines(inbox, "day.csv", ["junk"])
    with pytest.raises(SystemExit, match="1"):
        run("retail", 4, 1, "all", inbox / name)
    assert complaint in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    ("job", "buckets", "phases"),
    [
        ("direct", [], ["reading", "search", "objective"]),
        ("two-round", [1], ["reading", "coreset", "search", "objective"]),
    ],
)
def test_clustering_reports(run, inbox, job, buckets, phases):
    write_lines(inbox, "points.csv", POINTS)

    report = dict(line.split(": ") for line in run(job, inbox, 2, 1, *buckets))

    assert [
        name.removesuffix(" time") for name in report if name.endswith(" time")
    ] == phases
    fields = (
        "points",
        "k",
        "z",
        "initial_radius",
        "final_radius",
        "guesses",
        "objective",
        "center 0",
        "center 1",
    )
    assert [report[name] for name in fields][:-1] == [
        "5",
        "2",
        "1",
        "0.5",
        "0.5",
        "1",
        "1.0",
        "0.0,0.0",
    ]
    assert report["center 1"].startswith("20.0,")
    assert (report["input"], report["lines left out"]) == (str(inbox), "1")


def test_transaction_jobs(run, inbox, tmp_path):
    write_lines(inbox, "day.csv", [*SALES, "junk"])
    expected = ["transactions: 6 rows", "quarantine: 1 rows"]

    assert run("audit", inbox, "Land")[1].split("\t")[1:] == [
        "7",
        "1",
        "0",
        "0",
        "2",
        "0",
        "4",
        "6",
    ]
    assert run("ingest-transactions", inbox, tmp_path / "a") == [
        *expected,
        "files: 1 rows",
    ]
    assert run("stream-transactions", inbox, tmp_path / "b") == expected
    assert run("merge-popularity", inbox, tmp_path / "c") == ["inserted: 2 products"]
    assert run("stream-leaderboard", inbox, 1, "all", tmp_path / "d") == [
        "popularity: 2 rows",
        "leaderboard: 1 rows",
    ]


def test_point_jobs(spark, run, inbox, tmp_path):
    write_lines(inbox, "points.csv", POINTS)
    point_table(spark, [0, 1, 50]).write.parquet(str(tmp_path / "table"))

    assert run("ingest-points", inbox, tmp_path / "a") == [
        "points: 5 rows",
        "quarantine: 1 rows",
        "files: 1 rows",
    ]
    refresh_output = run("refresh-centers", inbox, 2, 1, 2, tmp_path / "b")
    assert refresh_output == ["picks: 4 rows", "files: 1 rows", "centers: 2 rows"]
    assert run("stream-coresets", inbox, 3, 2, tmp_path / "c") == ["picks: 3 rows"]
    label_output = run("label", tmp_path / "table", 2, 0, 1, tmp_path / "d")
    assert label_output == ["coreset: 3 rows", "centers: 2 rows", "labels: 3 rows"]


@pytest.mark.parametrize(
    "command",
    [
        "",
        "retail 4 1 all",
        "retail 0 1 all x",
        "retail 4 -1 all x",
        "direct x 0 1",
        "direct x 1 -1",
        "two-round x 1 1 0",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
