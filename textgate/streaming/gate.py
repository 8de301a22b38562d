"""Run screens and running counts as Structured Streaming queries with checkpoints.

* Gated outputs use the file sink, partitioned by ``decision``: each micro-batch is committed
  through the sink's metadata log, so a restart from the checkpoint neither loses nor repeats a
  row, and readers of the output folder only see committed files.
* Running counts run in update mode; ``foreachBatch`` writes the keys a batch changed into a
  folder named by the batch id, overwriting it if that batch is replayed, so replays are
  idempotent. The current value of a key is the row of the highest batch id.
* Deduplication keeps the ids already seen in the state store (RocksDB by default, so state
  larger than memory spills to local disk and is snapshotted into the checkpoint).

``available_now=True`` processes everything present when the query starts, then stops; the
same calls with a processing-time trigger run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a stateful query first starts).

    Each state partition has a store of its own, so files grow as needed: preallocated ones
    take 5 MB of disk a partition, whatever it holds."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def start_gated(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                interval: str = "1 minute", name: str | None = None) -> StreamingQuery:
    """Append every row of ``stream`` to ``out``, one folder per ``decision`` value."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .partitionBy("decision").option("path", out)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def start_gated_batches(stream: DataFrame, transform, out: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Apply the batch function ``transform`` to each micro-batch and write its rows under
    ``out/batch_id=<id>``, one folder per ``decision``. For screens that need batch-only
    operators (such as the join for lists over the broadcast bound); a replayed batch
    overwrites its own folder, so outputs stay exactly-once."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (transform(batch).write.mode("overwrite").partitionBy("decision")
         .parquet(f"{out}/batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_appending(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                    interval: str = "1 minute") -> StreamingQuery:
    """Append the rows of ``stream`` (for example closed windows) to a Parquet folder."""
    writer = (stream.writeStream.format("parquet").outputMode("append").option("path", out)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_running_counts(counts: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Run an aggregation in update mode, writing each batch's changed keys under
    ``out/batch_id=<id>`` (overwritten when a batch is replayed)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def latest_counts(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current value of every key written by ``start_running_counts``: its latest batch's row."""
    written = spark.read.parquet(out)
    values = [c for c in written.columns if c not in (*keys, "batch_id")]
    return (written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
            .select(*keys, "_latest.*"))


def run(query: StreamingQuery) -> None:
    """Wait for a query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
