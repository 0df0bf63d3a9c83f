"""Key-value access to Spark's state store from inside `foreachBatch`.

The store is only accessible through a streaming aggregation, so upserts and lookup keys are
written to an inbox log that a second streaming query consumes. In update mode that query emits
only the keys it received, so the cost of a request scales with its size, not the total state size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.session import create_job_session
from tidelog.storage.batches import BATCH_COLUMN, BatchFolders, BatchLog
from tidelog.storage.scratch import create_scratch_folder


class KeyedState:
    """Stores the row with the highest `batch` for each key. Null keys are supported.

    Upserts are idempotent, so a failed `exchange` call is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = create_job_session(spark)
        self._path = path
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema)
        self._inbox = BatchLog(
            spark, f"{path}/inbox", f"{schema}, version bigint, asked bigint"
        )
        self._sent = BatchFolders(spark, f"{path}/sent")

    def sent_through(self) -> int:
        """Return the highest `max_batch` of any successful `exchange`, or -1 if there is none."""
        return self._sent.last()

    def exchange(
        self, updates: DataFrame, max_batch: int, lookups: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `updates` from batches up to `max_batch`, then return the rows for `lookups`."""
        request_id = self._inbox.last_batch() + 1
        keys = (
            (updates.limit(0) if lookups is None else lookups)
            .select(self._keys)
            .distinct()
        )
        request = updates.withColumn(
            "version", F.col(BATCH_COLUMN).cast("bigint")
        ).unionByName(
            keys.withColumn("asked", F.lit(request_id).cast("bigint")),
            allowMissingColumns=True,
        )
        self._inbox.append(request, request_id)
        results_path = create_scratch_folder(self._spark)

        def write_results(batch_df: DataFrame, _: int) -> None:
            matches = batch_df.filter(
                (F.col("asked") == request_id) & F.col("version").isNotNull()
            )
            matches.select(self._schema.names).write.parquet(
                results_path, mode="append"
            )

        writer = (
            self._held().writeStream.outputMode("update").foreachBatch(write_results)
        )
        writer = writer.option("checkpointLocation", f"{self._path}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        self._sent.mark(max_batch)
        self._inbox.folders.retire(lambda inbox_batch: inbox_batch < request_id)
        return self._spark.read.schema(self._schema).parquet(results_path)

    def _held(self) -> DataFrame:
        requests = self._inbox.follow(self._spark)
        value_cols = [name for name in self._schema.names if name not in self._keys]
        return requests.groupBy(self._keys).agg(
            *(F.max_by(name, "version").alias(name) for name in value_cols),
            *(F.max(name).alias(name) for name in ("version", "asked")),
        )
