"""Joins that choose their strategy from the measured size of one side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.names import quoted_col, make_temp_column_name
from ambit.limits import get_limits, estimate_narrow_row_count, estimate_task_count
from ambit.scratch import checkpointed

# A key with at most this many rows cannot cause a straggler, however small the other tasks are.
_MIN_SKEW_ROWS = 1000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted and their lookup
    rows are replicated for every salt value. The salt is a hash of the whole row, so it is
    deterministic across task retries. ``how`` is ``inner`` or one of the ``left`` joins.
    ``lookup_rows`` is an optional upper bound on the lookup's size in narrow rows. A plain row
    count is not a valid bound if the lookup has string columns, which can have any length.
    """
    keys = list(keys)
    if lookup_rows is None:
        lookup = checkpointed(lookup)
        lookup_rows = estimate_narrow_row_count(lookup)
    if lookup_rows <= get_limits(rows).broadcast_rows:
        return rows.join(F.broadcast(lookup), keys, how)

    hot_keys = _find_hot_keys(rows, keys)
    salt_col = make_temp_column_name("lane", rows, lookup)
    replicated = _with_salt(lookup, hot_keys, keys, salt_col, copied=True)
    return (
        _with_salt(rows, hot_keys, keys, salt_col)
        .join(replicated.hint("merge"), [*keys, salt_col], how)
        .drop(salt_col)
    )


def repartition_with_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them over as many tasks as they need.

    Worth the shuffle before an aggregation whose partial results are much wider than the input rows.
    """
    salt_col = make_temp_column_name("lane", rows)
    return (
        _with_salt(rows, _find_hot_keys(rows, keys), keys, salt_col)
        .repartition(estimate_task_count(rows), *keys, salt_col)
        .drop(salt_col)
    )


def split_by_key_size(
    rows: DataFrame, key: str, most_rows: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the small-key rows, the large-key rows with the ``n_parts`` their key needs, and the total row count.

    A small key is safe to partition by: it has at most ``most_rows`` rows and does not cause a
    straggler by exceeding the average task size. Keys, including null, are counted by hash, so a
    collision can occasionally classify all rows of a small key as large. Counting scans ``rows``
    once, and so does each non-empty result.
    """
    hash_col = make_temp_column_name("key", rows)
    hashed = rows.withColumn(hash_col, F.hash(key))
    candidate_key = F.when(
        F.col("count") > min(most_rows, _MIN_SKEW_ROWS), F.col(hash_col)
    ).alias(hash_col)
    sizes = checkpointed(
        hashed.groupBy(hash_col)
        .count()
        .groupBy(candidate_key)
        .agg(F.sum("count").alias("n"))
    )
    n_rows = sizes.agg(F.sum("n")).first()[0] or 0
    rows_per_part = min(
        most_rows, max(_MIN_SKEW_ROWS, n_rows // estimate_task_count(rows))
    )
    large_keys = (
        sizes.dropna()
        .select(hash_col, F.ceil(F.col("n") / rows_per_part).alias("n_parts"))
        .where("n_parts > 1")
    )
    n_large = large_keys.count()
    if not n_large:
        return rows, rows.withColumn("n_parts", F.lit(1)).limit(0), n_rows
    small, large = (
        lookup_join(hashed, large_keys, [hash_col], how, n_large)
        for how in ("left_anti", "inner")
    )
    return small.drop(hash_col), large.drop(hash_col), n_rows


def find_new_rows(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows of ``batch`` that are not in the much larger ``history``. Both must be deduplicated.

    A plain anti-join would shuffle the history. If the batch is within the broadcast limit, it is
    broadcast to filter the history scan instead.
    """
    batch, keys = checkpointed(batch), batch.columns
    if estimate_narrow_row_count(batch) <= get_limits(batch).broadcast_rows:
        history = F.broadcast(history.join(F.broadcast(batch), keys, "left_semi"))
    return batch.join(history, keys, "left_anti")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs salting, including null keys.

    Only the ``top_rows`` hottest keys are returned. Any other has too small a fraction of the rows to matter.
    """
    limits = get_limits(rows)
    salt_counts = rows.groupBy(F.xxhash64(*keys).alias("key")).agg(
        F.ceil(F.count("*") / limits.task_rows).alias("lanes")
    )
    return checkpointed(
        salt_counts.where("lanes > 1").orderBy(F.desc("lanes")).limit(limits.top_rows)
    )


def _with_salt(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    copied: bool = False,
) -> DataFrame:
    """Add ``salt_col`` with one salt per row or, if ``copied``, replicate each row for every salt of its key."""
    hash_col = make_temp_column_name("key", rows)
    n_salts_col = make_temp_column_name("lanes", rows)
    joined = rows.join(
        F.broadcast(hot_keys.toDF(hash_col, n_salts_col)),
        F.xxhash64(*keys) == F.col(hash_col),
        "left",
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    hashable = [
        quoted_col(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = (
        F.explode(F.sequence(F.lit(0), n_salts - 1))
        if copied
        else F.pmod(F.xxhash64(*hashable), n_salts)
    )
    return joined.withColumn(salt_col, salt).drop(hash_col, n_salts_col)
