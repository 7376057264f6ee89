"""Customer segmentation by product variety and purchase frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.operators.clustering.evaluation import label_points
from ambit.operators.clustering.two_round import kcenter_outliers
from ambit.operators.spatial.points import with_dimension
from ambit.scratch import checkpointed


def build_customer_features(transactions: DataFrame) -> DataFrame:
    """Build a point table of each customer's distinct product and transaction counts."""
    sales = transactions.where("quantity > 0 AND customer_id IS NOT NULL")
    counts = F.array(F.count_distinct("product_id"), F.count_distinct("transaction_id"))
    features = sales.groupBy(F.col("customer_id").alias("point_id")).agg(
        counts.cast("array<double>").alias("vec")
    )
    return with_dimension(features, 2)


def segment_customers(
    transactions: DataFrame, k: int, z: int, n_buckets: int
) -> DataFrame:
    """Assign each customer a ``center_rank`` and ``distance``, flagging the ``z`` farthest as outliers."""
    features = checkpointed(build_customer_features(transactions))
    labelled = label_points(features, kcenter_outliers(features, k, z, n_buckets), z)
    return labelled.selectExpr(
        "point_id AS customer_id", "center_rank", "distance", "is_outlier"
    )
