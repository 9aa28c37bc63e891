"""Scoring cost-risk requests as they arrive, with a model loaded once.

Scoring is stateless, so the stream writes to a Parquet file sink, whose commit log makes
every request appear exactly once even when a micro-batch is replayed after a restart.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from clinicflow.operators.cost_model import score
from clinicflow.streaming.common import read_landing, run_available


def run_scoring_stream(spark: SparkSession, model: PipelineModel, landing: str, schema, checkpoint: str,
                       sink: str, available_now: bool = True, files_per_trigger: int = 1):
    scored = score(model, read_landing(spark, landing, schema, files_per_trigger))
    writer = scored.writeStream.format("parquet").option("path", sink).outputMode("append")
    return run_available(writer, checkpoint, available_now)
