"""Jobs that write clustering tables: bucketed points, labelled points and centers refreshed from coresets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.arguments import validate_clustering_params
from ambit.operators.clustering.coresets import build_group_coresets, weighted_coreset
from ambit.operators.clustering.evaluation import label_points
from ambit.operators.clustering.two_round import BUCKET_ORDER, search_picks
from ambit.operators.joins import lookup_join
from ambit.operators.spatial.points import filter_valid_points, with_bucket
from ambit.scratch import cached, checkpointed
from ambit.sources.coordinates import points_by_file
from ambit.sources.lines import detect_file_changes, open_lines
from ambit.sources.store import Store


def write_bucketed_points(
    rows: DataFrame, n_buckets: int, output: str, dimension: int | None = None
) -> Store:
    """Write the valid points to the ``points`` table, partitioned by ``bucket``."""
    bucketed_df = filter_valid_points(with_bucket(rows, n_buckets), dimension)
    with Store(rows.sparkSession, output).commit(n_buckets=n_buckets) as store:
        # Rebalance so that a small bucket is written as one file and a large one is split across tasks.
        store.replace(
            "points", bucketed_df.hint("rebalance", "bucket"), partition_by=["bucket"]
        )
    return store


def cluster_and_label(
    rows: DataFrame,
    k: int,
    z: int,
    n_buckets: int,
    output: str,
    dimension: int | None = None,
) -> Store:
    """Cluster the valid points and write the ``coreset``, ``centers`` and ``labels`` tables.

    Each table is committed separately, so rerunning an interrupted job resumes from the first
    missing table. An ``output`` created with different settings or input points is rejected.
    """
    validate_clustering_params(k, z, n_buckets)
    store = Store(rows.sparkSession, output)
    size = k + z + 1
    [checksum] = rows.selectExpr(
        "concat_ws(':', count(*), bit_xor(xxhash64(point_id, size(vec), vec)))"
    ).first()
    settings = store.expect(
        k=k, z=z, n_buckets=n_buckets, dimension=dimension, source=checksum
    )
    points_df = filter_valid_points(rows.select("point_id", "vec"), dimension)

    def compute_centers() -> DataFrame:
        centers_df = search_picks(
            store.read("coreset"), BUCKET_ORDER, k, z, most_picks=n_buckets * size
        )
        return centers_df.drop("bucket", "pick_rank", "weight", "radius")

    def compute_labels() -> DataFrame:
        center_ids_df = store.read("centers").selectExpr(
            "center_rank", "point_id AS center_id"
        )
        labelled_df = lookup_join(
            label_points(points_df, store.read("centers"), z),
            center_ids_df,
            ["center_rank"],
            lookup_rows=k,
        )
        return labelled_df.select(
            "point_id", "center_rank", "center_id", "distance", "is_outlier"
        )

    steps = {
        "coreset": lambda: weighted_coreset(points_df, size, n_buckets),
        "centers": compute_centers,
        "labels": compute_labels,
    }
    for table, compute in steps.items():
        if table not in store:
            with store.commit(**settings):
                store.replace(table, compute())
    return store


def build_file_coresets(lines_df: DataFrame, size: int, dimension: int) -> DataFrame:
    """Build a weighted coreset of up to ``size`` points per file, each identified by its ``line_no``."""
    with cached(points_by_file(lines_df, dimension)) as points_df:
        return checkpointed(
            build_group_coresets(points_df, ["file_name"], size)
        ).withColumnRenamed("point_id", "line_no")


def refresh_centers(
    spark: SparkSession, path: str, k: int, z: int, output: str, dimension: int
) -> Store:
    """Build coresets for the new and changed files at ``path``, then overwrite the ``centers`` table.

    ``picks`` stores a coreset per file and version, and ``files`` tracks each file's current
    version. A file removed from ``path`` still contributes its stored coreset.
    """
    validate_clustering_params(k, z)
    store = Store(spark, output)
    settings = store.expect(k=k, z=z, dimension=dimension)
    changes = detect_file_changes(
        open_lines(spark, path), store.get("files"), "refresh int"
    )
    n_files, n_changed = changes.files.agg(
        F.count("*"), F.count_if("is_changed")
    ).first()
    if n_files == 0 and "centers" in store:
        return store

    refresh_id = store.notes.get("refresh", 0) + 1
    files_df = changes.files.withColumn(
        "refresh", F.expr(f"IF(is_changed, {refresh_id}, refresh)")
    ).drop("is_changed")
    with store.commit(**settings, refresh=refresh_id, files_summarized=n_changed):
        store.append(
            "picks",
            build_file_coresets(changes.lines, k + z + 1, dimension).withColumn(
                "refresh", F.lit(refresh_id)
            ),
        )
        store.upsert("files", files_df, ["file_name"])
        current_coresets_df = store.read("picks").join(
            store.read("files"), ["file_name", "refresh"], "left_semi"
        )
        centers_df = search_picks(current_coresets_df, ["file_name", "pick_rank"], k, z)
        store.replace(
            "centers", centers_df.drop("refresh", "pick_rank", "weight", "radius")
        )
    return store
