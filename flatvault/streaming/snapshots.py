"""Apply landed offer snapshots as they arrive, with restartable progress.

A landing writes the rows of one or more whole snapshots into a folder of its own,
in as many files as Spark likes, and then announces that folder with one small
file. The stream reads the announcements, so it never sees part of a snapshot;
``maxFilesPerTrigger`` bounds the landings of a micro-batch. The stream's checkpoint
records which announcements were consumed, and each batch writes its versions
into a satellite partition of its own (dynamic partition overwrite). A batch re-run
after a stop therefore rewrites the same partitions: nothing is appended twice and
nothing is skipped. Inside a batch, snapshots apply in landing-time order through
the same load as a refresh. A new snapshot not later than the history already
applied is rejected and recorded, not applied; rows of an applied snapshot that land
late only add offers that were never held. Each batch starts from the current state (one
row per key) the previous batch left, so it never re-reads the whole satellite history.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatvault.operators import offers
from flatvault.plans.warehouse import SATELLITE, OfferWarehouse, append_versions
from flatvault.schema import OFFER_RAW_SCHEMA, SATELLITE_COLUMNS
from flatvault.sources import layers

REJECTED = "rejected_snapshots"
PROGRESS = "progress"
LANDED, ANNOUNCED = "landed", "announced"
_PROGRESS_SCHEMA = "batch_id bigint, applied_ts timestamp_ntz, state string"


def land(spark: SparkSession, snapshots: DataFrame, landing_dir: str) -> None:
    """Write whole snapshots into the landing folder, then announce them to the stream."""
    folder = uuid.uuid4().hex
    snapshots.write.parquet(os.path.join(landing_dir, LANDED, folder))
    name = spark.range(1).select(F.lit(folder).alias("folder"))
    name.coalesce(1).write.mode("append").json(os.path.join(landing_dir, ANNOUNCED))


def _before(spark: SparkSession, wh: OfferWarehouse, batch_id: int):
    """(version of the state, latest applied time) left by the other batches that applied snapshots.

    A batch re-run after a stop keeps its id, so its own earlier progress row is ignored.
    Without progress, the state is derived once from the stored history (minus anything this
    batch wrote), and the latest applied time is the newest version time there.
    """
    progress = layers.read_layer(spark, wh.root, PROGRESS, spark.createDataFrame([], _PROGRESS_SCHEMA))
    prev = progress.where(F.col("batch_id") != batch_id).agg(F.max(F.struct("applied_ts", "batch_id", "state")).alias("p")).first()["p"]
    if prev is not None:
        return prev["state"], prev["applied_ts"]
    step = f"batch-{batch_id}"
    return wh.state_before(step, None), wh.satellite(skip=step).agg(F.max("valid_from")).first()[0]


def apply_snapshots(spark: SparkSession, batch: DataFrame, wh: OfferWarehouse, batch_id: int = 0) -> None:
    """Apply the whole snapshots of one micro-batch to the warehouse satellite.

    Order of writes: the satellite partition, the new current state, then one
    progress row. A re-run of the batch finds the state other batches left (its own
    progress row is ignored) and rewrites the same partitions and state.
    """
    step = f"batch-{batch_id}"
    applied = wh.applied(skip=step).select("dataflow_id")
    snaps = offers.snapshots_of(batch).join(applied, "dataflow_id", "left_anti").collect()  # one row per new snapshot
    since, latest = _before(spark, wh, batch_id)
    stale_ids = [r["dataflow_id"] for r in snaps if latest is not None and r["dataflow_dttm"] <= latest]
    if stale_ids:
        stale = offers.snapshots_of(batch.where(F.col("dataflow_id").isin(stale_ids)))
        layers.append_batches(stale, wh.root, REJECTED, "dataflow_id")
        batch = batch.where(~F.col("dataflow_id").isin(stale_ids))
    if batch.isEmpty():
        return
    append_versions(spark, batch, wh, since, step, step)
    times = [r["dataflow_dttm"] for r in snaps if r["dataflow_id"] not in stale_ids]
    newest = max(times + [latest] * (latest is not None), default=None)
    layers.append_rows(spark.createDataFrame([(batch_id, newest, step)], _PROGRESS_SCHEMA), wh.root, PROGRESS)


def start(
    spark: SparkSession,
    landing_dir: str,
    wh: OfferWarehouse,
    checkpoint: str,
    landings_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; with ``available_now`` it stops once the folder is consumed."""
    source = (
        spark.readStream.schema("folder string")
        .option("maxFilesPerTrigger", landings_per_batch)
        .json(os.path.join(landing_dir, ANNOUNCED))
    )

    def apply(announced: DataFrame, batch_id: int) -> None:
        folders = [os.path.join(landing_dir, LANDED, r["folder"]) for r in announced.collect()]  # one row per landing
        if folders:
            apply_snapshots(spark, spark.read.schema(OFFER_RAW_SCHEMA).parquet(*folders), wh, batch_id)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def appended(spark: SparkSession, wh: OfferWarehouse) -> DataFrame:
    """Rows the stream appended to the satellite, in the load's output layout."""
    schema = wh.satellite().select(*SATELLITE_COLUMNS).schema.add("change", "string")
    rows = wh.own(SATELLITE, spark.createDataFrame([], schema))
    return rows.select(
        "apartment_offer_rk", "valid_from", "dataflow_id", "change", "hashdiff_key", "delete_flg", "id_offer", "address", "price"
    )
