"""Continuous loads with Structured Streaming.

Each stream hands its micro-batches to ``foreachBatch``, which runs the same
batch operators as the scheduled loads (keyed upserts, cursors, pending
rows).  The checkpoint records which input offsets were taken; a micro-batch
replayed after a failure, or by a new checkpoint, changes nothing that it has
written before, and completes what it hadn't.  The warehouse tables are the
state; only ``merge_late_landings`` also keeps keys in Spark's streaming state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provender import schemas
from provender.functions.calendar import literal
from provender.functions.documents import json_object_is_valid
from provender.operators.upsert import upsert
from provender.plans.warehouse import LANDINGS, LOAD_ID, Warehouse
from provender.sources.tables import Sources
from provender.store import sized_tasks


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    # The query works in a copy of the session, with the settings of its start.
    with sized_tasks(stream.sparkSession):
        return writer.start()


def _releasing(wh: Warehouse, body):
    def handler(batch: DataFrame, batch_id: int) -> None:
        with wh.one_run():
            body(batch)
    return handler


def stage_order_documents(orders: DataFrame, wh: Warehouse, checkpoint: str, **trigger) -> StreamingQuery:
    """Stage each micro-batch of order versions: newest version per order
    wins, an older version never replaces a stored newer one."""
    def body(batch):
        wh.stage_documents("orders", batch, use_cursor=False)
    return _start(orders, _releasing(wh, body), checkpoint, **trigger)


def stage_outbox_events(outbox: DataFrame, wh: Warehouse, checkpoint: str, **trigger) -> StreamingQuery:
    """Stage outbox events by id with a ``valid_json`` flag; invalid payloads
    also go to quarantine."""
    def body(batch):
        rows = batch.select("id", "event_ts", "event_type", "event_value",
                            json_object_is_valid(F.col("event_value")).alias("valid_json"))
        rows = wh._materialize(rows)
        if rows.count() == 0:  # builds all partitions at once
            return
        wh._merge("stream_outbox", rows, ["id"])
        bad = rows.where(~F.col("valid_json")).select(
            F.lit("outbox").alias("source"), F.col("id").cast("string").alias("row_key"),
            F.lit("malformed_json").alias("reason"), F.col("event_ts").alias("arrived_at"),
            F.col("event_value").alias("row"))
        wh._quarantine(bad, "outbox")
    return _start(outbox, _releasing(wh, body), checkpoint, **trigger)


def merge_delivery_landings(feed: DataFrame, wh: Warehouse, checkpoint: str,
                            **trigger) -> StreamingQuery:
    """Keep one current row per delivery: the newest landing wins (a later
    null replaces a value), with the last fetch time and the number of
    distinct fetches."""
    table = "delivery_current"

    def body(batch):
        batch = wh._materialize(batch)
        if batch.count() == 0:
            return
        stored = wh.store.read(table)
        cols = [c for c in schemas.DELIVERY.names if c != "delivery_id"]
        per_fetch = batch.groupBy("delivery_id", "fetched_at").agg(
            F.any_value(F.struct(*cols)).alias("_row"))
        if stored is not None:
            last = stored.select("delivery_id", F.col("last_fetched_at").alias("_last"))
            per_fetch = per_fetch.join(last, "delivery_id", "left").where(
                F.col("_last").isNull() | (F.col("fetched_at") > F.col("_last")))
        fresh = (per_fetch.groupBy("delivery_id")
                 .agg(F.max_by("_row", "fetched_at").alias("_row"),
                      F.max("fetched_at").alias("last_fetched_at"),
                      F.count(F.lit(1)).alias("new_landings"))
                 .select("delivery_id", *[F.col(f"_row.{c}").alias(c) for c in cols],
                         "last_fetched_at", "new_landings"))
        if stored is None:
            merged = fresh.withColumnRenamed("new_landings", "landings")
        else:
            prior = stored.select("delivery_id", F.col("landings").alias("_prior"))
            fresh = (fresh.join(prior, "delivery_id", "left")
                     .withColumn("landings", F.coalesce("_prior", F.lit(0)) + F.col("new_landings"))
                     .drop("_prior", "new_landings"))
            merged = upsert(stored, fresh, ["delivery_id"])
        wh.store.write(table, merged)
    return _start(feed, _releasing(wh, body), checkpoint, **trigger)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, where it may outgrow the memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def merge_late_landings(feed: DataFrame, wh: Warehouse, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep one current row per delivery from landings in any order.

    The landing fetched last gives the values, nulls included, whenever it
    arrives.  ``landings`` counts each fetch of a delivery once: the streaming
    state remembers every (delivery_id, fetched_at) without a time limit, so
    neither a late landing nor a late repeat is mistaken.  The number of the last
    micro-batch is saved with the table, so a replayed one isn't counted twice.
    That number belongs to one checkpoint; another one raises ``ValueError``.
    """
    table = "delivery_landings"
    values = [c for c in schemas.DELIVERY.names if c != "delivery_id"]
    saved = wh.store.read_state(table)
    if saved and saved["checkpoint"] != checkpoint:
        raise ValueError(f"{table} continues the checkpoint {saved['checkpoint']}")

    def newest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("delivery_id")
                .agg(F.max_by(F.struct(*values), "last_fetched_at").alias("row"),
                     F.max("last_fetched_at").alias("last_fetched_at"), F.sum("landings").alias("landings"))
                .select("delivery_id", "row.*", "last_fetched_at", "landings"))

    def handler(batch: DataFrame, number: int) -> None:
        with wh.one_run():
            fresh = wh._materialize(newest(batch.select(
                "delivery_id", *values, F.col("fetched_at").alias("last_fetched_at"), F.lit(1).alias("landings"))))
            fresh.count()  # a replayed batch must run too, or Spark wouldn't save its state
            done = wh.store.read_state(table)
            if done and number <= done["batch"]:
                return
            wh.store.merge(table, fresh.select("delivery_id"), ["delivery_id"],
                           lambda stored: fresh if stored is None else newest(stored.unionByName(fresh)))
            wh.store.write_state(table, {"checkpoint": checkpoint, "batch": number})
    with _state_on_disk(wh.spark):
        return _start(feed.dropDuplicates(["delivery_id", "fetched_at"]), handler, checkpoint, **trigger)


def maintain_user_dimension(users: DataFrame, wh: Warehouse, checkpoint: str,
                            **trigger) -> StreamingQuery:
    """Stage user versions and upsert dm_users; ids are hashes of the user
    key, so they never change across batches or restarts."""
    def body(batch):
        wh.stage_documents("users", batch, use_cursor=False)
        wh.load_users()
    return _start(users, _releasing(wh, body), checkpoint, **trigger)


STREAM_SCHEMAS = {"orders": schemas.ORDER_DOC, "outbox": schemas.BONUS_OUTBOX,
                  "deliveries": schemas.DELIVERY_FEED}


def _union_streams(streams: dict[str, DataFrame]) -> DataFrame:
    """Several input streams as one, each row carried in its source's typed
    struct column (the others null), so one query and one checkpoint cover
    them all."""
    out = None
    for name, df in streams.items():
        cols = [F.lit(name).alias("_source")]
        for other in streams:
            schema = STREAM_SCHEMAS[other]
            if other == name:
                cols.append(F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
                            .alias(other))
            else:
                cols.append(F.lit(None).cast(schema).alias(other))
        tagged = df.select(*cols)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _untag(batch: DataFrame, source: str) -> DataFrame:
    return batch.where(F.col("_source") == source).select(f"{source}.*")


def _ingest(wh: Warehouse, batch: DataFrame, kinds: set[str]) -> None:
    """Land one micro-batch of the unioned streams into staging."""
    if "orders" in kinds:
        wh.stage_documents("orders", _untag(batch, "orders"), use_cursor=False)
    if "outbox" in kinds:
        wh.stage_outbox(_untag(batch, "outbox"), use_cursor=False)
    if "deliveries" in kinds:
        rows = wh._materialize(_untag(batch, "deliveries"))
        if rows.count():
            load_id = (wh.store.last_appended(LANDINGS) or 0) + 1
            current = wh.store.read_appended(LANDINGS)
            if current is not None:
                # Exact repeats share their fetch time, so only landings from
                # the batch's earliest fetch time on need comparing.
                low = rows.agg(F.min("fetched_at")).collect()[0][0]
                seen = (current.where(F.col("fetched_at") >= literal(low))
                        .select("delivery_id", "fetched_at"))
                rows = rows.join(seen, ["delivery_id", "fetched_at"], "left_anti")
            wh.store.append(LANDINGS, rows.dropDuplicates(["delivery_id", "fetched_at"]),
                            LOAD_ID, load_id)


def prepare_static(wh: Warehouse, static: Sources) -> None:
    """Stage the inputs that are read as they are (users, restaurants, couriers)."""
    with wh.one_run():
        wh.stage_documents("users", static.user_docs)
        wh.stage_documents("restaurants", static.restaurant_docs)
        wh.stage_couriers(static.courier_feed)


def _refresh(wh: Warehouse, static: Sources, streamed_deliveries: bool) -> None:
    """Incremental dds refresh."""
    if streamed_deliveries:
        landings = wh.store.read_appended(LANDINGS)
        if landings is None:
            landings = wh.spark.createDataFrame(
                [], schemas.StructType(schemas.DELIVERY_FEED.fields +
                                       [schemas.StructField(LOAD_ID, schemas.LongType())]))
        wh.refresh_dds(static, landings, LOAD_ID)
    else:
        wh.refresh_dds(static)


def keep_fact_current(orders: DataFrame, outbox: DataFrame, wh: Warehouse, static: Sources,
                      checkpoint: str, **trigger) -> StreamingQuery:
    """Order and outbox streams drive the sales fact; lines whose event,
    delivery or dimensions have not arrived wait in pending."""
    prepare_static(wh, static)

    def body(batch):
        _ingest(wh, batch, {"orders", "outbox"})
        _refresh(wh, static, streamed_deliveries=False)
    stream = _union_streams({"orders": orders, "outbox": outbox})
    return _start(stream, _releasing(wh, body), checkpoint, **trigger)


def refresh_courier_ledger(orders: DataFrame, outbox: DataFrame, deliveries: DataFrame,
                           wh: Warehouse, static: Sources, checkpoint: str,
                           **trigger) -> StreamingQuery:
    """Order, outbox and delivery streams; after each micro-batch the
    affected courier-months of the ledger are recomputed and upserted."""
    prepare_static(wh, static)

    def body(batch):
        _ingest(wh, batch, {"orders", "outbox", "deliveries"})
        _refresh(wh, static, streamed_deliveries=True)
        wh.refresh_ledger_groups()
    stream = _union_streams({"orders": orders, "outbox": outbox, "deliveries": deliveries})
    return _start(stream, _releasing(wh, body), checkpoint, **trigger)


def refresh_restaurant_settlement(orders: DataFrame, outbox: DataFrame, wh: Warehouse,
                                  static: Sources, checkpoint: str, **trigger) -> StreamingQuery:
    """Order and outbox streams; after each micro-batch the affected
    restaurant-days of the settlement are recomputed and upserted."""
    prepare_static(wh, static)

    def body(batch):
        _ingest(wh, batch, {"orders", "outbox"})
        _refresh(wh, static, streamed_deliveries=False)
        wh.refresh_settlement_groups()
    stream = _union_streams({"orders": orders, "outbox": outbox})
    return _start(stream, _releasing(wh, body), checkpoint, **trigger)
