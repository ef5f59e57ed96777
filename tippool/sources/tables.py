"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tippool.schemas import INPUT_TABLES, Schema, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(f"{data_dir}/{name}.parquet")
        .selectExpr(*schema)
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
