"""Running keyed aggregates over a stream of arriving files.

A stream is read from a landing folder of Parquet files (oldest first). The
aggregation is stateful Structured Streaming in update mode: each
micro-batch emits the new totals of the keys it touched. ``foreachBatch``
writes them to ``<result>/batch_id=<n>``, replacing that folder if the batch
is replayed after a failure, so the persisted result is exactly-once; the
checkpoint (state and offsets) lets a restarted query resume from the last
committed batch. No watermark is used: late rows, however late, update the
key they belong to. The current result is the latest total per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def read_landing(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _batch_writer(result_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")
    return write


def start_running_aggregate(stream: DataFrame, keys: list[str | Column], aggs: list[Column],
                            result_path: str, checkpoint_path: str,
                            available_now: bool = True, query_name: str | None = None
                            ) -> StreamingQuery:
    """Start the stateful aggregation and its exactly-once result writer.

    ``available_now`` processes everything that has arrived and stops (the
    batch-style schedule); otherwise the query keeps running on arrivals.
    State lives in RocksDB unless the session names another provider, so it
    may exceed executor memory.
    """
    spark = stream.sparkSession
    if not spark.conf.get(_PROVIDER_KEY, None):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    agg = stream.groupBy(*keys).agg(*aggs)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_batch_writer(result_path)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_running_result(spark: SparkSession, result_path: str, keys: list[str],
                        values: list[str]) -> DataFrame:
    """The latest total per key over every committed batch."""
    log = spark.read.parquet(result_path)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
