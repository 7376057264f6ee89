"""Read raw lines from text files or from a Parquet table that archives them."""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ambit.arguments import require_not_none
from ambit.limits import get_limits
from ambit.operators.arrow import create_local_dataframe
from ambit.operators.joins import lookup_join
from ambit.scratch import checkpointed
from ambit.sources.files import is_file

LINE_SCHEMA = "file_name string, line_no bigint, line string"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class TextFiles:
    """Headerless text files at a path, which can be a file, directory or glob pattern.

    ``file_name`` is the full path, so files with the same name in different directories do not collide.
    """

    spark: SparkSession
    path: str

    def texts(self) -> DataFrame:
        """Read ``file_name`` and ``line`` with a plain scan, for jobs that do not need line numbers."""
        return _with_file_metadata(self.spark.read.text(self.path)).select(
            "file_name", "line"
        )

    def lines(self) -> DataFrame:
        """Read ``file_name``, ``line_no`` (zero-based within each file) and ``line``."""
        return with_line_numbers(_with_file_metadata(self.spark.read.text(self.path)))

    def versions(self, known_versions_df: DataFrame | None = None) -> DataFrame:
        """Return ``file_name``, a ``version`` from size and modification time, and ``parts`` (just the file itself)."""
        listing_df = _list_files(self.spark, self.path)
        return listing_df.selectExpr(
            "path AS file_name",
            "stamp AS version",
            "array(struct(path, stamp)) AS parts",
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the lines of the files in ``files_df``, a subset of :meth:`versions`. No other file is opened."""
        return with_line_numbers(
            _with_file_metadata(
                _filter_by_paths(
                    self.spark.read.text(self.path), files_df.select("file_name")
                )
            )
        )

    def stream(self) -> DataFrame:
        """Stream whole files as they arrive. Apply :func:`with_line_numbers` to each micro-batch to add ``line_no``."""
        return _with_file_metadata(
            stream_files(self.spark, self.spark.readStream.format("text"), self.path)
        )

    def whole_files(
        self, batch_df: DataFrame, processed_df: DataFrame | None
    ) -> DataFrame:
        """Number the lines of a micro-batch from :meth:`stream`, whose files are always complete and new."""
        return with_line_numbers(batch_df)


@dataclass(frozen=True)
class LineTable:
    """A Parquet table of ``file_name``, ``line_no`` and ``line``, with the same interface as :class:`TextFiles`."""

    spark: SparkSession
    path: str

    def texts(self) -> DataFrame:
        """Read ``file_name`` and ``line``."""
        return self.lines().select("file_name", "line")

    def lines(self) -> DataFrame:
        """Read ``file_name``, ``line_no`` and ``line``."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.path)

    def versions(self, known_versions_df: DataFrame | None = None) -> DataFrame:
        """Return each ``file_name``, a checksum of its lines as ``version``, and the Parquet ``parts`` containing them.

        Part files that are unchanged since the previous result, ``known_versions_df``, are not opened.
        """
        listing_df = checkpointed(_list_files(self.spark, self.path))
        scan_df = self.lines()
        reused_stats = []
        if known_versions_df is not None:
            known_parts_df = known_versions_df.select("file_name", F.inline("parts"))
            reused_stats.append(
                known_parts_df.join(listing_df, ["path", "stamp"], "left_semi")
            )
            scan_df = _filter_by_paths(
                scan_df,
                listing_df.join(known_parts_df, ["path", "stamp"], "left_anti").select(
                    "path"
                ),
            )
        part_stats_df = scan_df.groupBy(
            "file_name", F.col("_metadata.file_path").alias("path")
        ).agg(F.count("*").alias("n_lines"), F.bit_xor(line_hash()).alias("checksum"))
        return (
            functools.reduce(
                DataFrame.unionByName,
                reused_stats,
                part_stats_df.join(listing_df, "path"),
            )
            .groupBy("file_name")
            .agg(
                F.expr("concat_ws(':', sum(n_lines), bit_xor(checksum)) AS version"),
                F.expr(
                    "sort_array(collect_list(struct(path, stamp, n_lines, checksum))) AS parts"
                ),
            )
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the lines of the files in ``files_df``, a subset of :meth:`versions`. Only their parts are opened."""
        scan_df = _filter_by_paths(
            self.lines(), files_df.select(F.explode("parts.path")).distinct()
        )
        return lookup_join(
            scan_df.drop("_metadata"),
            files_df.select("file_name"),
            ["file_name"],
            "left_semi",
        )

    def stream(self) -> DataFrame:
        """Stream lines from the table's Parquet files as they arrive."""
        reader = self.spark.readStream.format("parquet").schema(LINE_SCHEMA)
        return stream_files(self.spark, reader, self.path)

    def whole_files(
        self, batch_df: DataFrame, processed_df: DataFrame | None
    ) -> DataFrame:
        """Read all lines of the micro-batch's unprocessed files, including lines in parts from later batches."""
        file_names_df = batch_df.select("file_name").distinct()
        file_names_df = checkpointed(
            file_names_df
            if processed_df is None
            else file_names_df.join(processed_df, "file_name", "left_anti")
        )
        min_name, max_name = map(
            F.lit, file_names_df.agg(F.min("file_name"), F.max("file_name")).first()
        )
        candidates_df = self.lines().where(
            F.col("file_name").between(min_name, max_name)
        )
        return lookup_join(candidates_df, file_names_df, ["file_name"], "left_semi")


class FileChanges(NamedTuple):
    """Files added or modified since a job last recorded its file versions."""

    files: DataFrame
    """File versions to record, with an ``is_changed`` flag for content changes and the job's previous metadata."""

    lines: DataFrame
    """All lines of the changed files."""


def detect_file_changes(
    source: TextFiles | LineTable,
    known_versions_df: DataFrame | None,
    metadata_ddl: str,
) -> FileChanges:
    """Compare ``source`` with ``known_versions_df``, which also has the columns defined in ``metadata_ddl``."""
    metadata_schema = StructType.fromDDL(metadata_ddl)
    if known_versions_df is None:
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in metadata_schema
        }
        files_df = (
            source.versions()
            .withColumn("is_changed", F.lit(True))
            .withColumns(null_columns)
        )
        return FileChanges(checkpointed(files_df), source.lines())
    joined_df = source.versions(known_versions_df).join(
        known_versions_df.select("file_name", F.struct("*").alias("old")),
        "file_name",
        "left",
    )
    diff_df = joined_df.where("NOT parts <=> old.parts").selectExpr(
        "*", "NOT version <=> old.version AS is_changed"
    )
    files_df = checkpointed(
        diff_df.withColumns(
            {name: F.col("old")[name] for name in metadata_schema.names}
        ).drop("old")
    )
    return FileChanges(files_df, source.lines_of(files_df.where("is_changed")))


def line_hash() -> Column:
    """Hash a line together with its line number."""
    return F.xxhash64("line_no", "line")


def open_lines(spark: SparkSession, path: str) -> TextFiles | LineTable:
    """Return a :class:`LineTable` if ``path`` ends in ``.parquet``, otherwise :class:`TextFiles`."""
    require_not_none(path=path)
    path = str(path)
    return (LineTable if path.rstrip("/").endswith(".parquet") else TextFiles)(
        spark, path
    )


def stream_files(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Stream ``path`` in size-limited micro-batches.

    Spark only monitors directories and glob patterns, so a single file path is converted to a glob.
    """
    if is_file(spark, path):
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.option("maxBytesPerTrigger", get_limits(spark).batch_bytes).load(path)


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to a text scan, regardless of how the files were split.

    A task reads a split in order, so a line's number is its offset within the split plus the line
    count of the file's preceding splits. An initial scan computes those counts without copying lines.
    Both scans must use the same splits even if executors are added or removed, so this pins the session's
    ``spark.sql.files.minPartitionNum`` if it is unset. If the splits still differ, the job fails.
    """
    if "line_no" in scan_df.columns:
        return scan_df
    spark = scan_df.sparkSession
    split_keys = ["file_name", "split_start"]
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    indexed_df = scan_df.withColumn("serial", F.monotonically_increasing_id())
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("n_lines"), F.min("serial").alias("first")
    )
    split_offset = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - F.col("n_lines")
    line_no_expr = """IF(serial - first BETWEEN 0 AND n_lines - 1, earlier + serial - first,
                    raise_error('the splits of ' || file_name || ' changed while it was read')) AS line_no"""
    joined_df = lookup_join(
        indexed_df,
        split_stats_df.withColumn("earlier", split_offset),
        split_keys,
        "left",
    )
    return joined_df.selectExpr("file_name", line_no_expr, "line")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``path`` and ``stamp`` (size and modification time) without opening any file."""
    files_df = spark.read.format("binaryFile").load(path)
    stamp_expr = "concat_ws(':', length, unix_millis(modificationTime)) AS stamp"
    # A scan returns no row for a zero-byte file, but truncating a file still counts as a change.
    # Only Spark's file index, which it maintains for every scan, includes empty files.
    all_paths_df = create_local_dataframe(
        spark,
        [{"path": uri.replace(":///", ":/", 1)} for uri in files_df.inputFiles()],
        "path string",
    )
    non_empty_df = files_df.selectExpr("_metadata.file_path AS path", stamp_expr)
    return non_empty_df.join(all_paths_df, "path", "full").fillna("empty", ["stamp"])


def _filter_by_paths(scan_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Filter a scan to the given paths using bounded ``IN`` lists, since Spark only prunes files on literal paths."""
    path_batches = itertools.batched(
        (path for (path,) in paths_df.toLocalIterator()), get_limits(scan_df).top_rows
    )
    filtered_scans = (
        scan_df.where(F.col("_metadata.file_path").isin(*batch)).select(
            "*", "_metadata"
        )
        for batch in path_batches
    )
    return functools.reduce(
        DataFrame.union, filtered_scans, scan_df.select("*", "_metadata").limit(0)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
