"""Generate small datasets of edge-case rows. All values, including the malformed lines, are synthetic."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ambit.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
PRODUCTS = [
    "9",
    "10",
    "10A",
    "10a",
    "010",
    "",
    " 7",
    "é",
    "é",
    "～",
    "\U0001f381",
    "50505",
]
COUNTRIES = (
    ["Upper_Marrowen"] * 6
    + ["Keldavia"] * 4
    + ["keldavia", "Keldavia ", "all", "", "a/b=c", "Å"]
)
CUSTOMERS = [*range(-2, 25), 2**63 - 1, -(2**63)]
INTEGER_TEXTS = [
    "007",
    "+7",
    "-0",
    "7.0",
    " 7",
    "",
    "3 pcs",
    "٧",
    "9223372036854775808",
    "7\n",
]
TIME_TEXTS = [
    "2025-02-30 10:00:00",
    "2024-02-29 23:59:59",
    "2025-01-05 24:00:00",
    "2025-01-05 23:59:60",
    "2025-1-5 10:00:00",
    "2025-01-05T10:00:00",
    "2025-01-05",
    "0000-01-01 00:00:00",
    "1500-03-01 00:00:00",
]
DECIMAL_TEXTS = [
    "1.",
    ".5",
    "+1e2",
    "-0.0",
    "1E-400",
    "1e999",
    "NaN",
    "Infinity",
    "1.5d",
    "0x10",
    ".",
    "\t1",
]
POINT_LINES = [
    "",
    "  ",
    ",,",
    " ,",
    "lat,lon",
    "1;2",
    "1,2,,",
    " 1 , 2 ",
    "1,2, ",
    ",1,2",
    "1",
    "1,2,3,4",
]


def write_tables(data_dir, tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_path(data_dir, name),
            row_group_size=100,
        )
    return str(data_dir)


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    pickups = _random_vectors(rng, 700, 2)
    sites = _random_vectors(rng, 160, 2)
    readings = _random_vectors(rng, 200, 16)
    sites[1] = sites[0] = [0.0, 0.0]
    plan_sizes = {"current": 6, "Current": 1, "proposed": 9, "curbside": 70}
    return {
        "invoice_rows": [
            row
            for _ in range(500)
            for row in [_invoice_row(rng)] * rng.choice([1, 1, 1, 3])
        ],
        "invoice_text": _split_into_files(
            rng, [_invoice_line(rng) for _ in range(600)]
        ),
        "pickup_text": _split_into_files(
            rng, [_point_line(rng, 2) for _ in range(600)]
        ),
        "survey_text": _split_into_files(
            rng, [_point_line(rng, 3) for _ in range(150)]
        ),
        "pickup_points": [
            (
                point_id,
                vec,
                rng.choice(["A", "A", "A", "a", "", "B", None]),
                _maybe_null(rng, _random_timestamp(rng, 2)),
            )
            for point_id, vec in zip(
                rng.sample(range(-2000, 2000), len(pickups)), pickups
            )
        ],
        "sensor_points": [
            (3 * n - 40, vec, rng.choice(["idle", "peak", "fault", "", None, None]))
            for n, vec in enumerate(readings)
        ],
        "demand_sites": [
            (
                2 * n - 9,
                vec,
                rng.choice([1, 1, 1, 2, 5, 2**55, 0, -3, None]) if n > 1 else 1,
            )
            for n, vec in enumerate(sites)
        ],
        "center_plans": [
            *(
                (name, 2 * rank, vec)
                for name, n in plan_sizes.items()
                for rank, vec in enumerate(_random_vectors(rng, n, 2))
            ),
            ("withdrawn", 0, [NAN, 1.0]),
        ],
        "embeddings": list(enumerate(_random_vectors(rng, 60, 64))),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value


def _random_timestamp(rng, n_days):
    # The range starts on a daylight saving transition, when many time zones skip an hour.
    return dt.datetime(2024, 3, 10) + dt.timedelta(
        minutes=rng.randrange(n_days * 24 * 60)
    )


def _invoice_row(rng):
    sold_at = _random_timestamp(rng, rng.choice([40, 400]))
    loaded_at = sold_at + dt.timedelta(hours=rng.choice([-500, 1, 1, 72, 72.01, 300]))
    values = (
        str(rng.randrange(150)),
        rng.choice(PRODUCTS + PRODUCTS[-1:] * 5),
        rng.choice(["MUG", "mug", "", 'JUG, "TALL"']),
        rng.choice([1, 2, 3, 2**40, 0, -1]),
        sold_at,
        rng.choice([0.0, 1.25]),
        rng.choice(CUSTOMERS),
        rng.choice(COUNTRIES),
    )
    return (*(_maybe_null(rng, value) for value in values), loaded_at)


def _invoice_line(rng):
    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.25 else str(default)

    fields = [
        "500",
        rng.choice(PRODUCTS),
        maybe_edge_case("MUG", ["", " MUG ", '"JUG, TALL"']),
        maybe_edge_case(rng.choice([1, 2, 0, -4]), INTEGER_TEXTS),
        maybe_edge_case("2025-01-05 10:00:00", TIME_TEXTS),
        maybe_edge_case(2.5, DECIMAL_TEXTS),
        maybe_edge_case(rng.choice(CUSTOMERS), INTEGER_TEXTS),
        rng.choice(COUNTRIES),
        "extra",
        "",
    ]
    return ",".join(fields[: 8 if rng.random() < 0.8 else rng.randrange(11)])


def _place(rng, dimension):
    """Return a random point on a coarse grid, so that tied distances and distances exactly equal to a radius are common."""
    sample = rng.random()
    if sample < 0.3:
        return [rng.choice([0.0, -0.0])] * dimension
    if sample < 0.33:
        return [rng.choice([-1e30, 40.0, 1e15]) for _ in range(dimension)]
    center = rng.choice([0, 0, 50, -300])
    return [(center + round(rng.gauss(0, 6))) / 100 for _ in range(dimension)]


def _random_vectors(rng, n, dimension):
    padding = [1.0] * (dimension - 1)
    invalid_vectors = [
        None,
        [],
        padding,
        [*padding, 1.0, 1.0],
        [None, *padding],
        [*padding, NAN],
        [-INF, *padding],
    ]
    return [
        rng.choice(invalid_vectors) if rng.random() < 0.08 else _place(rng, dimension)
        for _ in range(n)
    ]


def _point_line(rng, dimension):
    sample = rng.random()
    values = list(map(repr, _place(rng, dimension)))
    if sample < 0.08:
        return rng.choice(POINT_LINES)
    return ",".join(
        [rng.choice(DECIMAL_TEXTS), *values[1:]] if sample < 0.16 else values
    )


def _split_into_files(rng, lines):
    """Assign lines to random files, leaving gaps in each file's line positions, and shuffle the rows."""
    file_names = ["10.csv", "9.csv", "9.csv", "Z.csv", "a.csv", "é.csv"]
    rows = [
        (rng.choice(file_names), position, line) for position, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return [*rows, ("nothing.csv", 0, "")]
