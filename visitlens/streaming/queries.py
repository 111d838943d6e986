"""Streaming versions of the audience, user-count and quarantine jobs.

Each query keeps its progress and state under one folder in the shared
checkpoint folder. Writes made from ``foreachBatch`` are keyed by the batch
id and replace that batch's partition, so a batch re-run after a failure
writes the same rows again instead of adding them twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from visitlens.functions.epoch import hour_start
from visitlens.operators.parse import parse_clicks
from visitlens.operators.rules import RuleSet
from visitlens.operators.visits import audit_clicks, category_visits
from visitlens.plans.reports import DEFAULT_MIN_DAYS
from visitlens.streaming.history import BatchHistory

# Every batch runs one task for each partition of a stream's state, whatever the batch holds, and each
# task reports figures on all partitions to the driver. Spark keeps the number from a stream's first start.
STATE_PARTITIONS = 32

PAIRS_SCHEMA = "category string, uid string"
AUDIENCE_SCHEMA = "category string, users bigint, batch_id bigint"
OPEN_SCHEMA = "window_start timestamp, category string, total bigint, max_ts bigint"
WINDOW_SCHEMA = f"{OPEN_SCHEMA}, batch_id bigint, open boolean"
MEMBER_SCHEMA = "window_start timestamp, category string, uid string"


def _write_batch(df: DataFrame, path: str, batch_id: int, *inner: str) -> None:
    """Replace the ``batch_id`` partition of the table at ``path`` with ``df``, split further by ``inner``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *inner)
        .parquet(path)
    )


def _resolved_once(rule_set: RuleSet, state_dir: str) -> RuleSet:
    """The same rules, stored for one run of a stream; otherwise every batch would resolve them again."""
    path = f"{state_dir}/rules/{uuid4().hex}"
    rule_set.resolved.write.parquet(path)
    stored = rule_set.resolved.sparkSession.read.schema(rule_set.resolved.schema).parquet(path)
    return replace(rule_set, resolved=stored)


@contextmanager
def _shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Start streams with at most ``most`` shuffle partitions; the session's own setting is put back afterwards."""
    key = "spark.sql.shuffle.partitions"
    own = spark.conf.get(key)
    spark.conf.set(key, str(min(int(own), most)))
    try:
        yield
    finally:
        spark.conf.set(key, own)


def _start(df: DataFrame, state_dir: str, process, output_mode: str, once: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(process)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


@dataclass
class RejectionStream:
    """Every unusable log line with its reason, appended to a Parquet quarantine table.

    The file sink commits each batch's files in its own log, so a restart
    neither loses a row nor writes one twice.
    """

    state_dir: str

    @property
    def quarantine_path(self) -> str:
        return f"{self.state_dir}/quarantine"

    def start(self, clicks: DataFrame, rule_set: RuleSet, tz: str = "UTC", once: bool = True) -> StreamingQuery:
        rejected = audit_clicks(clicks, _resolved_once(rule_set, self.state_dir), tz)
        writer = (
            rejected.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.quarantine_path)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path)
