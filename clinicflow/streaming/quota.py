"""Request quotas on a stream of requests.

Per (client, endpoint) the state holds the open window's start and the number of requests
allowed in it. Requests behind the watermark are dropped; a key's state is evicted by an
event-time timeout once the watermark passes its window's end. Repeated deliveries of a
request are dropped within the watermark. Requests without user or IP are always allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from clinicflow.operators.quota import classify_requests, with_client
from clinicflow.session import ship_package
from clinicflow.streaming.common import read_landing, run_available, use_rocksdb_state

OUTPUT_SCHEMA = "event_id long, client string, endpoint string, ts timestamp, allowed boolean, remaining int"
STATE_SCHEMA = "window_start_us long, used int"


def fold_with_state(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    client, endpoint = key
    if state.hasTimedOut:
        state.remove()
        return
    pdf = pd.concat(list(batches), ignore_index=True)
    watermark_us = int(state.getCurrentWatermarkMs()) * 1000
    pdf = pdf[pdf["ts_us"] >= watermark_us].sort_values(["ts_us", "event_id"], kind="mergesort")
    if pdf.empty:
        return
    start, used = (state.get if state.exists else (None, 0))
    limit = int(pdf["quota_limit"].iloc[0])
    span = int(pdf["window_minutes"].iloc[0]) * 60_000_000
    allowed, remaining = [], []
    for t in pdf["ts_us"].to_numpy():
        t = int(t)
        if start is None or t > start + span:
            start, used = t, 0
        if used < limit:
            allowed.append(True)
            remaining.append(limit - used - 1)
            used += 1
        else:
            allowed.append(False)
            remaining.append(0)
    state.update((start, used))
    state.setTimeoutTimestamp(max((start + span) // 1000 + 1, int(state.getCurrentWatermarkMs()) + 1))
    yield pd.DataFrame({"event_id": pdf["event_id"].to_numpy(), "client": client, "endpoint": endpoint,
                        "ts": pdf["ts"].to_numpy(), "allowed": allowed, "remaining": remaining})


def quota_decisions(events: DataFrame, watermark: str = "6 hours") -> DataFrame:
    classified = with_client(classify_requests(events)).withColumn("ts", F.col("ts").cast("timestamp"))
    classified = (classified.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["event_id"])
                  .withColumn("ts_us", F.unix_micros("ts")))
    known = classified.where(F.col("client").isNotNull()).select(
        "client", "endpoint", "event_id", "ts", "ts_us", "quota_limit", "window_minutes")
    decided = known.groupBy("client", "endpoint").applyInPandasWithState(
        fold_with_state, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    anonymous = classified.where(F.col("client").isNull()).select(
        "event_id", "client", "endpoint", "ts", F.lit(True).alias("allowed"),
        (F.col("quota_limit") - 1).cast("int").alias("remaining"))
    return decided.unionByName(anonymous)


def run_quota_stream(spark: SparkSession, landing: str, schema, checkpoint: str, sink: str,
                     watermark: str = "6 hours", available_now: bool = True, files_per_trigger: int = 1):
    ship_package(spark)
    use_rocksdb_state(spark)
    decisions = quota_decisions(read_landing(spark, landing, schema, files_per_trigger), watermark)
    writer = decisions.writeStream.format("parquet").option("path", sink).outputMode("append")
    return run_available(writer, checkpoint, available_now)
