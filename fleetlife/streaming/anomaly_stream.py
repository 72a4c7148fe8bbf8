"""Anomaly detection while staged readings arrive as a stream.

The batch rules carry over unchanged:

* rapid degradation is a stream-stream inner equi-join of the readings with
  themselves shifted by the lag, on ``(engine_id, cycle)``.  Both sides keep
  their rows in join state, so a rise is found whichever of its two readings
  arrives later, and late rows still produce their events;
* critical RUL is a stream-static anti-join against the log as given.

Events reach the anomaly log through ``foreachBatch``: each micro-batch writes
only its own ``run_id`` partition with dynamic overwrite, so a batch replayed
after a restart rewrites its events instead of repeating them, and the
checkpoint makes the query resume where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import DEFAULT_CONFIG, FleetConfig
from fleetlife.operators.anomalies import assign_ids, detect_critical_rul, detect_rapid_degradation
from fleetlife.session import cut_lineage
from fleetlife.sources.store import append_anomalies, ensure_anomaly_log, read_anomaly_log


# The join keeps all readings as state.  It lies on disk, in one store for each task instead of four,
# and each batch saves only what it changed.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started within; they keep them, the session does not."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def anomaly_events(readings: DataFrame, log: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming events of both rules; works on a batch DataFrame as well."""
    rapid = detect_rapid_degradation(readings, config)
    critical = detect_critical_rul(readings, log, config)
    return rapid.unionByName(critical)


def _batch_writer(store_dir: str, prefix: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{prefix}-{batch_id:09d}"
        spark = batch.sparkSession
        log = (read_anomaly_log(spark, store_dir, keep_run=True)
               .filter(F.col("run_id") != run_id).drop("run_id"))
        # Numbering goes over the events several times; each time would run the join on its state again.
        events = cut_lineage(batch.withColumn("_rule", F.when(F.col("anomaly_type") == "CRITICAL_RUL", 1).otherwise(0)))
        stamped = assign_ids(events, log, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        append_anomalies(stamped, store_dir, run_id)
    return write


def start_anomaly_stream(spark: SparkSession, source: str, log: DataFrame, store_dir: str,
                         checkpoint: str, config: FleetConfig = DEFAULT_CONFIG,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         name: str = "stream"):
    """Start the detection query over Parquet files arriving under ``source``.

    ``log`` is the anomaly log as given; events are appended to the store's log.
    Returns the running ``StreamingQuery``.  A checkpoint keeps the kind of state it began with.
    """
    ensure_anomaly_log(spark, store_dir)
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (anomaly_events(stream, log, config).writeStream
              .foreachBatch(_batch_writer(store_dir, name))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _settings(spark, STATE_CONF):
        return writer.start()


def stream_anomaly_detection(spark: SparkSession, source: str, log: DataFrame, store_dir: str,
                             checkpoint: str, config: FleetConfig = DEFAULT_CONFIG,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything under ``source`` and return the events logged by the stream."""
    query = start_anomaly_stream(spark, source, log, store_dir, checkpoint, config,
                                 max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return (read_anomaly_log(spark, store_dir)
            .select("engine_id", "cycle", "anomaly_type", "severity", "detail"))
