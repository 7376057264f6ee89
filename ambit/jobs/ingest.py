"""Incremental ingestion of raw files into typed tables, with a quarantine table for invalid lines.

Both jobs record each file's version and a checksum of its loaded lines in the same commit as the
rows. A rerun reads only new or changed files and loads the appended lines. If a previously loaded
line has been modified or deleted, it raises ``ValueError`` and loads nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.joins import lookup_join
from ambit.operators.spatial.points import get_dimension
from ambit.scratch import cached, checkpointed
from ambit.sources.coordinates import parse_points, with_point_ids
from ambit.sources.lines import detect_file_changes, line_hash, open_lines
from ambit.sources.store import Store
from ambit.sources.transactions import FIELDS, parse_transactions

LINEAGE_COLUMNS = ("file_name", "line_no")


def ingest_transactions(spark: SparkSession, path: str, output: str) -> Store:
    """Load transaction files into the ``transactions`` and ``quarantine`` tables in ``output``."""
    store = Store(spark, output)
    lines_df, progress_df = _read_unprocessed_lines(path, store)
    with store.commit(), cached(parse_transactions(lines_df)) as parsed_df:
        append_transactions(store, parsed_df)
        store.upsert("files", progress_df, ["file_name"])
    return store


def append_transactions(store: Store, parsed_df: DataFrame) -> None:
    """Append accepted lines as typed rows and quarantine the rest as raw text, both with lineage columns."""
    store.append(
        "transactions", parsed_df.where("accepted").select(*LINEAGE_COLUMNS, *FIELDS)
    )
    store.append(
        "quarantine", parsed_df.where("NOT accepted").select(*LINEAGE_COLUMNS, "line")
    )


def read_ingested_transactions(store: Store) -> DataFrame:
    """Return every ingested line with its parseable fields and an ``accepted`` flag."""
    accepted_df = store.read("transactions").withColumn("accepted", F.lit(True))
    return accepted_df.unionByName(
        parse_transactions(store.read("quarantine")).drop("line")
    )


def ingest_points(
    spark: SparkSession, path: str, output: str, dimension: int | None = None
) -> Store:
    """Load point files into the ``points`` and ``quarantine`` tables in ``output``.

    Each line gets a sequential ``point_id`` in file order, and later runs continue the sequence.
    The first run that finds a valid point sets the dimension for all later runs.
    """
    store = Store(spark, output)
    first_id = store.notes.get("n_lines", 0)
    stored_dimension = store.notes.get("dimension")
    if dimension and stored_dimension and dimension != stored_dimension:
        raise ValueError(
            f"{output} holds points of dimension {stored_dimension}, not {dimension}"
        )
    lines_df, progress_df = _read_unprocessed_lines(path, store)
    numbered_df, n_lines = with_point_ids(lines_df, first_id)
    with cached(parse_points(numbered_df, stored_dimension or dimension)) as parsed_df:
        [n_points] = parsed_df.agg(F.count("vec")).first()
        dimension = get_dimension(parsed_df) if n_points else stored_dimension
        with store.commit(n_lines=first_id + n_lines, dimension=dimension):
            store.append(
                "points",
                parsed_df.where("status = 'ok'").select(
                    "point_id", "vec", *LINEAGE_COLUMNS
                ),
            )
            store.append(
                "quarantine",
                parsed_df.where("status != 'ok'").select(
                    "point_id", *LINEAGE_COLUMNS, "status", "line"
                ),
            )
            store.upsert("files", progress_df, ["file_name"])
    return store


def read_ingested_points(store: Store) -> DataFrame:
    """Return every ingested line with its ``point_id`` and ``status``, plus ``vec`` for valid points."""
    points_df = store.read("points").withColumn("status", F.lit("ok"))
    return points_df.unionByName(
        store.read("quarantine").drop("line"), allowMissingColumns=True
    )


def _read_unprocessed_lines(path: str, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the unprocessed lines and the progress rows to upsert into ``files`` once they are loaded."""
    changes = detect_file_changes(
        open_lines(store.spark, path),
        store.get("files"),
        "last_line_no bigint, loaded string",
    )
    lines_df = lookup_join(
        changes.lines,
        changes.files.select("file_name", "last_line_no"),
        ["file_name"],
        "left",
    )
    is_loaded = F.expr("coalesce(line_no <= last_line_no, false)")
    checksums_df = lines_df.groupBy("file_name").agg(
        _checksum(is_loaded).alias("beginning"),
        _checksum(F.lit(True)).alias("whole"),
        F.max("line_no").alias("last"),
    )
    files_df = checkpointed(changes.files.join(checksums_df, "file_name", "full"))
    if rewritten_file := files_df.where(
        "is_changed AND loaded IS NOT NULL AND NOT loaded <=> beginning"
    ).first():
        raise ValueError(
            f"{rewritten_file.file_name} no longer begins with its loaded lines; give new files new names"
        )
    progress_cols = {
        "last_line_no": F.coalesce("last", "last_line_no"),
        "loaded": F.coalesce("whole", "loaded"),
    }
    progress_df = files_df.withColumns(progress_cols).select(
        "file_name", "version", "parts", *progress_cols
    )
    return lines_df.where(~is_loaded).drop("last_line_no"), progress_df


def _checksum(condition: Column) -> Column:
    return F.concat_ws(
        ":", F.count_if(condition), F.bit_xor(F.when(condition, line_hash()))
    )
