"""Plain output folders that any Spark reader can load."""

from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.storage.folders import Folder


def write_table(
    rows: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return a DataFrame over the written files.

    Any existing table stays in place until the new one is fully written, and is then moved aside.
    """
    spark = rows.sparkSession
    with Folder(spark, path).replacement() as staging:
        rows.write.save(
            staging.path, format=file_format, partitionBy=list(partition_by)
        )
    return spark.read.load(path, format=file_format, schema=rows.schema).select(
        rows.columns
    )


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a fitted model, replacing any existing one in the same way as `write_table`."""
    with Folder(spark, path).replacement() as staging:
        model.save(staging.path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
