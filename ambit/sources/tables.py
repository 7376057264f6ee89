"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ambit.sources.lines import LINE_SCHEMA, stream_files

SCHEMAS = {
    "invoice_rows": (
        "transaction_id string, product_id string, description string, quantity bigint, "
        "invoice_ts timestamp_ntz, unit_price double, customer_id bigint, country string, "
        "loaded_ts timestamp_ntz"
    ),
    "invoice_text": LINE_SCHEMA,
    "pickup_text": LINE_SCHEMA,
    "survey_text": LINE_SCHEMA,
    "pickup_points": "point_id bigint, vec array<double>, fleet string, pickup_ts timestamp_ntz",
    "sensor_points": "point_id bigint, vec array<double>, label string",
    "demand_sites": "site_id bigint, vec array<double>, weight bigint",
    "center_plans": "plan_name string, center_rank int, vec array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    return stream_files(spark, reader, table_path(data_dir, name))
