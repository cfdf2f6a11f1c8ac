"""Read the job's parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, read with its explicit schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))
