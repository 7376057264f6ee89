"""A job's output directory: Parquet tables with atomic multi-table commits.

Each write goes to a new subdirectory, ``<table>/store_part=<name>``. It becomes visible once a numbered
JSON commit file in ``_commits`` references it, so a job that fails midway leaves the previous state
readable. Files are never overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import itertools
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ambit.arguments import require_not_none
from ambit.operators.joins import lookup_join
from ambit.scratch import checkpointed
from ambit.sources.files import create_text, is_file, read_text

# Once a table has this many parts, the next upsert compacts it into a single part.
_MAX_UPSERTS = 16
_PART_COLUMN = "store_part"


class Store:
    """The tables under ``path`` and their JSON metadata (``notes``), as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        require_not_none(path=path)
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_committing = False
        self._load()

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(self, table: str) -> DataFrame:
        """Return the current rows of ``table``. Filters on key and partition columns are pushed down."""
        parts = self._tables[table]["parts"]
        keys = self._tables[table]["keys"]
        df = self._read_parts(table, parts)
        if keys and len(parts) > 1:
            latest_first = Window.partitionBy(*keys).orderBy(F.desc(_PART_COLUMN))
            df = df.withColumn("_age", F.row_number().over(latest_first)).where(
                "_age = 1"
            )
        return df.drop(_PART_COLUMN, "_age")

    def get(self, table: str) -> DataFrame | None:
        """Like :meth:`read`, but return ``None`` if the table does not exist."""
        return self.read(table) if table in self else None

    def expect(self, **settings: object) -> dict[str, object]:
        """Return ``settings``, or raise ``ValueError`` if they conflict with previously committed values."""
        for name, value in settings.items():
            if self.notes.get(name, value) != value:
                raise ValueError(
                    f"{self.path} was written with {name}={self.notes[name]}, not {value}"
                )
        return settings

    @contextmanager
    def commit(self, **notes: object) -> Iterator[Store]:
        """Atomically commit ``notes`` and all writes in the block, rolling back on failure."""
        self._is_committing = True
        try:
            yield self
            state = {"tables": self._tables, "notes": self.notes | notes}
            create_text(
                self.spark, self._commit_path(self._number + 1), json.dumps(state)
            )
        except BaseException:
            self._load()
            raise
        finally:
            self._is_committing = False
        self._number, self.notes = self._number + 1, state["notes"]

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the contents of ``table`` with ``df``."""
        self._write(table, df, [], partition_by=partition_by)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` and return the appended rows, read back from storage."""
        self._write(table, df, self._parts(table))
        return self._read_parts(table, self._parts(table)[-1:]).drop(_PART_COLUMN)

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into ``table`` on ``keys``, which must be unique and non-null in ``df``."""
        retained_parts = self._parts(table)
        if len(retained_parts) >= _MAX_UPSERTS:
            df = df.unionByName(self.read(table).join(df, list(keys), "left_anti"))
            retained_parts = []
        self._write(table, df, retained_parts, keys=keys)

    def accumulate(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        aggregations: Mapping[str, str],
        within: Column | None = None,
    ) -> None:
        """Aggregate ``updates`` with the existing rows for the same keys and upsert the result.

        ``aggregations`` maps each value column to a SQL aggregate such as ``sum`` or ``max``.
        ``within`` is an optional predicate for file skipping; it must match every updated key.
        """
        if table in self:
            updates = checkpointed(updates)
            existing = (
                self.read(table) if within is None else self.read(table).where(within)
            )
            combined = updates.unionByName(
                lookup_join(existing, updates.select(*keys), keys, "left_semi")
            )
            agg_exprs = [
                F.expr(f"{aggregate}({name})").alias(name)
                for name, aggregate in aggregations.items()
            ]
            updates = combined.groupBy(*keys).agg(*agg_exprs)
        self.upsert(table, updates, keys)

    def _load(self) -> None:
        self._number = self._count_commits()
        state = (
            json.loads(read_text(self.spark, self._commit_path(self._number)))
            if self._number
            else {}
        )
        self._tables, self.notes = state.get("tables", {}), state.get("notes", {})

    def _count_commits(self) -> int:
        """Count commits by exponential search. Versions are consecutive, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not is_file(self.spark, self._commit_path(version))

        upper_bound = next(
            2**power for power in itertools.count() if is_missing(2**power)
        )
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _parts(self, table: str) -> list[str]:
        return self._tables[table]["parts"] if table in self else []

    def _read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        table_dir = f"{self.path}/{table}"
        schema = StructType.fromJson(self._tables[table]["schema"]).add(
            _PART_COLUMN, "string"
        )
        reader = self.spark.read.schema(schema).option("basePath", table_dir)
        return reader.parquet(
            *(f"{table_dir}/{_PART_COLUMN}={part}" for part in parts)
        ).select(schema.names)

    def _write(
        self,
        table: str,
        df: DataFrame,
        retained_parts: list[str],
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ) -> None:
        if not self._is_committing:
            raise RuntimeError("tables are written inside `with store.commit():`")
        # Part names sort in write order. The random suffix avoids collisions with files from a failed attempt.
        part = (
            f"{self._number + 1:010d}-{len(retained_parts):06d}-{uuid.uuid4().hex[:8]}"
        )
        df.write.partitionBy(*partition_by).parquet(
            f"{self.path}/{table}/{_PART_COLUMN}={part}"
        )
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "keys": list(keys),
            "parts": [*retained_parts, part],
        }
