"""The warehouse: staging, dimensions and fact, and marts, with saved state.

Every load follows the same shape: read the saved cursor, select the rows
past it (the filter reaches the scan), transform, validate, upsert into the
table, and save the new cursor.  All tables and cursors of a run become
visible together when it ends.  A run that stops half way leaves the last
finished run in place, and the next one repeats the work.

Rows that reference a dimension row which has not arrived are kept in a
``pending`` table and retried by every later run; rows that break a rule go
to ``quarantine`` with a reason.  Deliveries, orders and fact lines that a
correction makes invalid, or leaves without a row they refer to, are taken
out again.  Mart rows are overwritten but never deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender import schemas
from provender.functions.calendar import DEFAULT_START, parse_cursor_ts, ts_literal
from provender.functions.documents import malformed_event_reason
from provender.operators import keys as surrogates
from provender.operators.cursors import CursorStore, after, batch_stats, batch_with_ties, max_value
from provender.operators.quality import FAIL, QUARANTINE, DataQualityError, split_by_rules
from provender.operators.upsert import changed_rows, replace_rows, upsert
from provender.operators.versions import latest_per_key
from provender.plans import constraints, dds, history, marts, staging
from provender.sources.documents import read_document_export
from provender.sources.tables import Sources
from provender.store import TableStore, sized_tasks

# Staged table name of each staging load, as reported.
STAGED_TABLES = {"ranks": "stg_ranks", "bonus_users": "stg_bonus_users", "outbox": "stg_outbox",
                 "users": "stg_users", "restaurants": "stg_restaurants", "orders": "stg_orders",
                 "couriers": "stg_couriers", "deliveries": "stg_deliveries"}
DDS_TABLES = ("dm_users", "dm_restaurants", "dm_timestamps", "dm_couriers", "dm_deliveries",
              "dm_products", "dm_orders", "fct_product_sales")
TABLE_SCHEMAS = {"dm_users": schemas.DM_USERS, "dm_restaurants": schemas.DM_RESTAURANTS,
                 "dm_timestamps": schemas.DM_TIMESTAMPS, "dm_couriers": schemas.DM_COURIERS,
                 "dm_deliveries": schemas.DM_DELIVERIES, "dm_products": schemas.DM_PRODUCTS,
                 "dm_orders": schemas.DM_ORDERS, "fct_product_sales": schemas.FCT_PRODUCT_SALES,
                 "order_delivery_bridge": schemas.BRIDGE, "dm_courier_ledger": schemas.LEDGER,
                 "dm_settlement_report": schemas.SETTLEMENT, "pending": schemas.PENDING,
                 "quarantine": schemas.QUARANTINE}


# Sequence number of the staging write that stored a row.  Later layers
# select staged rows by it, so rows that tie on their version time or arrive
# late are never skipped by a time cursor.
LOAD_ID = "_load_id"


# Landed courier API rows of a stream, stamped with LOAD_ID.
LANDINGS = "stg_landings"
EXPORTED = {"users": schemas.USER_DOC, "restaurants": schemas.RESTAURANT_DOC, "orders": schemas.ORDER_DOC}
EXPORT_TEXT = "_text"  # the JSON text of exported documents
# Dates of every final order version staged, also those a newer version replaced.
ORDER_DATES = "stg_order_dates"
# Batches of documents, by staged table, that were stored but not yet merged into it.
UNMERGED = "unmerged_"
# The menus of all restaurant versions staged.
MENUS = "stg_menus"
# Tables whose ``id`` stands for a natural key.  Instants aren't among them: their hash is one to one.
WITH_SURROGATES = ("dm_users", "dm_restaurants", "dm_couriers", "dm_deliveries", "dm_products", "dm_orders")
# Tables of whole documents or payloads, whose rows are replaced as a whole.
WIDE = ("stg_outbox", "stg_users", "stg_restaurants", "stg_orders", "stg_deliveries", "stream_outbox")
# The newest landing of each delivery that has no row of its own: it breaks a rule
# or its courier is unknown.  An older landing that arrives late must not bring it back.
LEFT_OUT = "left_out_deliveries"
# Orders whose rows are about to change, with the groups they stood in before.
# Each later step saves how far it has read.
CHANGES = "changed_orders"
NOT_YET = -1  # the position of a step that has never finished: all orders count as changed


class Warehouse:
    """A warehouse rooted at one folder; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, mode: str = QUARANTINE,
                 materialize: str = "persist"):
        """``mode``: ``quarantine`` sets rule-breaking rows aside, ``fail``
        stops the load.  ``materialize``: how a step keeps its batch —
        ``persist`` (memory and disk, rebuilt from immutable inputs if an
        executor is lost), ``write`` (Parquet under the warehouse folder) or
        ``checkpoint`` (Spark's reliable checkpoint directory)."""
        self.spark = spark
        self.store = TableStore(spark, root)
        self.cursors = CursorStore(self.store)
        self.mode = mode
        self._kept: list[DataFrame] = []
        self.materialize_mode = materialize

    # -- table access ------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """Current version of a table (empty with its schema before the first write)."""
        df = self.store.read(name, TABLE_SCHEMAS.get(name))
        if df is None:
            raise KeyError(f"table {name} has not been written")
        return df

    def has(self, name: str) -> bool:
        return self.store.exists(name)

    def _merge(self, name: str, batch: DataFrame, key: list[str], update: list[str] | None = None,
               version: str | None = None, gone: DataFrame | None = None) -> DataFrame:
        """Upsert ``batch`` by ``key``, and remove the rows whose key is in ``gone`` but not in ``batch``.

        A stored row keeps its surrogate id.
        """
        batch = constraints.guarded(name, batch, key[0])
        if name in WITH_SURROGATES:
            update = update or [c for c in batch.columns if c not in (*key, "id")]

        def combine(stored: DataFrame | None) -> DataFrame:
            if name in WIDE:
                return replace_rows(stored, batch, key, version, self._measured)
            rows = surrogates.apart(batch, stored, key) if name in WITH_SURROGATES else batch
            if stored is not None and gone is not None:
                stored = stored.join(gone.select(*key), key, "left_anti").select(*stored.columns)
            return upsert(stored, rows, key, update, version)
        keys = batch.select(*key) if gone is None else batch.select(*key).unionByName(gone.select(*key))
        return self.store.merge(name, keys, key, combine)

    def _materialize(self, df: DataFrame) -> DataFrame:
        """Keep a batch for the step's count, cursor and upsert.

        The batch is persisted (memory, spilling to disk) and built by the
        step's first action.  Its plan only reads immutable table versions
        and sources, so a lost executor's blocks are rebuilt exactly from
        them.  Batches are released when the run ends.
        """
        if self.materialize_mode == "write":
            return self.store.scratch(df)
        if self.materialize_mode == "checkpoint":
            return df.checkpoint(eager=True)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    def _measured(self, df: DataFrame) -> DataFrame:
        """Keep ``df`` and build it now, so that joins are planned by its true size."""
        kept = self._materialize(df)
        kept.count()
        return kept

    @contextmanager
    def one_run(self) -> Iterator[None]:
        """Show all writes inside at once at the end, or none if it fails; then drop kept batches."""
        try:
            with sized_tasks(self.spark), self.store.run():
                yield
        finally:
            self.release()

    def release(self) -> None:
        """Drop the batches kept so far, and the files that the run no longer needs.

        Call it between steps: no later step may read a batch of an earlier one.
        """
        for df in self._kept:
            df.unpersist()
        self._kept = []
        self.store.sweep()

    # -- changed orders ----------------------------------------------------

    def _note_changes(self, keys: DataFrame) -> None:
        """Log orders (``order_key``) before their rows, or those of their
        delivery, are written; call it with the old rows still in place."""
        if not self.has("dm_orders"):
            return
        couriers = self.table("dm_deliveries").select(F.col("delivery_id").alias("delivery_key"),
                                                      F.col("courier_key").alias("old_courier"))
        old = (self.table("dm_orders").join(keys, "order_key", "left_semi").join(couriers, "delivery_key", "left")
               .select("order_key", "old_courier", F.col("restaurant_key").alias("old_restaurant"),
                       F.col("order_ts").alias("old_ts")))
        self.store.append(CHANGES, keys.distinct().join(old, "order_key", "left"), LOAD_ID,
                          self._last_change() + 1)

    def _last_change(self) -> int:
        return self.store.last_appended(CHANGES) or 0

    def changed_orders(self, workflow: str) -> DataFrame:
        """Logged orders the workflow has not yet applied."""
        log = self.store.read_appended(CHANGES, self.cursors.integer(workflow, CHANGES, NOT_YET))
        if log is None:
            return self.spark.createDataFrame(
                [], "order_key string, old_courier string, old_restaurant string, old_ts timestamp_ntz")
        return log.drop(LOAD_ID)

    # -- pending and quarantine -------------------------------------------

    def _replace_pending(self, source: str, rows: DataFrame, tried: DataFrame) -> None:
        """Put ``rows`` in place of the pending rows of the keys ``tried``: deliveries or orders."""
        current = self.table("pending")
        rows = self._materialize(rows.select(*schemas.PENDING.names))
        tried = tried.toDF("_tried")
        match = (F.col("source") == source) & (F.substring_index("row_key", "/", 1) == F.col("_tried"))
        if rows.isEmpty() and current.join(tried, match, "left_semi").isEmpty():
            return
        self.store.write("pending", current.join(tried, match, "left_anti").unionByName(rows))

    def pending_keys(self, source: str, *missing: str) -> DataFrame:
        """Keys of the rows of ``source`` that wait for one of the ``missing`` kinds."""
        pending = self.table("pending").where((F.col("source") == source) & F.col("missing").isin(*missing))
        return pending.select(F.substring_index("row_key", "/", 1).alias("row_key")).distinct()

    def _quarantine(self, rows: DataFrame, what: str) -> None:
        rows = self._materialize(rows.select(*schemas.QUARANTINE.names))
        n = rows.count()
        if n == 0:
            return
        if self.mode == FAIL:
            raise DataQualityError(f"{what}: {n} rows break a rule")
        self._merge("quarantine", rows.dropDuplicates(["source", "row_key", "reason"]),
                    ["source", "row_key", "reason"])

    def set_aside(self, rows: DataFrame, what: str, mode: str | None = None) -> None:
        """Quarantine rule-breaking ``rows`` (quarantine columns); in fail mode raise."""
        previous = self.mode
        self.mode = mode or previous
        try:
            self._quarantine(rows, what)
        finally:
            self.mode = previous

    def expire_pending(self, as_of: dt.datetime, max_age: dt.timedelta | None) -> DataFrame:
        """Move pending rows that arrived before ``as_of - max_age`` to quarantine.

        Returns the expired rows.
        """
        pending = self.table("pending")
        if max_age is None:
            return pending.limit(0)
        limit = ts_literal(as_of - max_age)
        expired = self._materialize(pending.where(F.col("arrived_at") < limit))
        if expired.isEmpty():
            return expired
        self._merge("quarantine", expired.select(
            "source", "row_key", F.concat(F.lit("expired_"), F.col("missing")).alias("reason"),
            "arrived_at", F.lit(None).cast("string").alias("row")),
            ["source", "row_key", "reason"])
        self.store.write("pending", pending.where(~(F.col("arrived_at") < limit)))
        return expired

    # -- staging -----------------------------------------------------------

    def _stage(self, kind: str, batch: DataFrame, key: list[str], cursor_column: str | None,
               workflow: str | None, cursor_name: str | None = None,
               version: str | None = None) -> int:
        """Upsert one staged batch, then save its cursor; returns rows loaded."""
        name = STAGED_TABLES[kind]
        stored = self.store.read(name)
        load_id = F.lit((self.store.version(name) or 0) + 1).cast("long")
        if stored is None:
            # Written as it is built, and counted in the table.
            self._merge(name, batch.withColumn(LOAD_ID, load_id), key, version=version)
            n, top = batch_stats(self.store.read(name), cursor_column or key[0])
            if n == 0:
                self.store.forget(name)
        else:
            # Whole documents are kept in files: in memory they would push out what later steps need.
            batch = self.store.scratch(batch)
            # The next cursor comes from all rows read, also those that change nothing.
            n, top = batch_stats(batch, cursor_column or key[0])
            if n == 0:
                return 0
            # Re-read rows identical to the stored ones change nothing, so
            # they are neither rewritten nor handed to later layers again.
            changed = self.store.scratch(changed_rows(stored.drop(LOAD_ID), batch, key, version, self._measured))
            n = changed.count()
            if n:
                self._merge(name, changed.withColumn(LOAD_ID, load_id), key, version=version)
        if workflow is not None:
            self.cursors.save(workflow, {cursor_name or cursor_column: top})
        return n

    def _accepted_ranks(self, ranks: DataFrame) -> DataFrame:
        """The ranks that keep every rule; the others go to quarantine."""
        valid, rejected = split_by_rules(ranks, constraints.rank_rules())
        self._quarantine(rejected.select(
            F.lit("ranks").alias("source"), F.col("id").cast("string").alias("row_key"), "reason",
            F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.to_json(F.struct(*ranks.columns)).alias("row")), "ranks")
        return valid

    def stage_ranks(self, ranks: DataFrame) -> int:
        return self._stage("ranks", self._accepted_ranks(staging.ranks_copy(ranks)), ["id"], None, None)

    def stage_ranks_by_id(self, ranks: DataFrame, limit: int = 1) -> DataFrame:
        """One keyset page of ranks past the id cursor; returns the page."""
        cursor = self.cursors.integer("stg.ranks_by_id", "id")
        page = self._materialize(staging.ranks_after(ranks, cursor, limit))
        self._stage("ranks", self._accepted_ranks(page), ["id"], None, None)
        self.cursors.save("stg.ranks_by_id", {"id": max_value(page, "id")})
        return page

    def stage_bonus_users(self, users: DataFrame) -> int:
        return self._stage("bonus_users", staging.bonus_users_copy(users), ["id"], None, None)

    def stage_outbox(self, outbox: DataFrame, use_cursor: bool = True) -> int:
        cursor = self.cursors.integer("stg.outbox", "id") if use_cursor else -1
        return self._stage("outbox", staging.outbox_after(outbox, cursor), ["id"], "id", "stg.outbox")

    def stage_documents(self, kind: str, docs: DataFrame, limit: int | None = None,
                        use_cursor: bool = True, text: str | None = None, merge: bool = True) -> int:
        """Stage changed ``users``, ``restaurants`` or ``orders`` documents.

        With ``limit``, only the oldest changes up to that many rows are taken
        (ties on the boundary time included).  Without ``use_cursor`` (a
        stream, which tracks its own progress) every row after the initial
        cursor is merged; an older version never replaces a newer one.  Without
        ``merge`` the batch is only stored with its cursor, at a cost that doesn't
        grow with the table; the next load, or ``merge_batches``, merges it.
        """
        workflow = f"stg.{kind}"
        cursor = self.cursors.timestamp(workflow, "update_ts") if use_cursor else DEFAULT_START
        if limit is not None:
            rows, bound = batch_with_ties(docs, "update_ts", cursor, limit)
            if bound is None:
                return 0
        else:
            rows = after(docs, "update_ts", cursor)
        if merge:
            self.merge_batches(kind)
        if kind == "orders":
            dates = rows.select("final_status", "date").where(F.col("final_status").isin(*dds.FINAL_STATUSES))
            if not merge or not dates.isEmpty():
                self.store.append(ORDER_DATES, dates.distinct(), LOAD_ID,
                                  (self.store.last_appended(ORDER_DATES) or 0) + 1)
        if kind == "restaurants":
            menus = rows.select("_id", "menu", "update_ts")
            if not menus.isEmpty():
                self.store.append(MENUS, menus, LOAD_ID, (self.store.last_appended(MENUS) or 0) + 1)
        newest = staging.stage_documents(rows, text=text)
        if merge:
            return self._stage(kind, newest, ["object_id"], "update_ts", workflow, version="update_ts")
        log = UNMERGED + STAGED_TABLES[kind]
        number = (self.store.last_appended(log) or 0) + 1
        self.store.append(log, newest, LOAD_ID, number)
        n, top = batch_stats(self.store.read_appended(log, number - 1), "update_ts")
        self.cursors.save(workflow, {"update_ts": top})
        return n

    def merge_batches(self, kind: str) -> None:
        """Merge the batches of ``kind`` that are only stored so far, all at once."""
        log = UNMERGED + STAGED_TABLES[kind]
        rows = self.store.read_appended(log)
        if rows is None:
            return
        with self.one_run():
            self._stage(kind, latest_per_key(rows.drop(LOAD_ID), ["object_id"], ["update_ts"], wide=True), ["object_id"],
                        "update_ts", None, version="update_ts")
            self.store.forget_log(log)

    def stage_exports(self, folders: dict[str, str]) -> DataFrame:
        """Stage export files of ``users``, ``restaurants`` and ``orders``, given by folder.

        Returns the envelopes of all of them with their ``collection``.  Later
        layers load from them as from any staged documents.
        """
        for kind, folder in folders.items():
            docs = read_document_export(self.spark, folder, EXPORTED[kind], text=EXPORT_TEXT)
            self.stage_documents(kind, docs, text=EXPORT_TEXT)
        staged = [self.staged(kind).select(F.lit(kind).alias("collection"), "object_id", "update_ts", "object_value")
                  for kind in folders]
        return reduce(DataFrame.unionByName, staged)

    def stage_couriers(self, feed: DataFrame) -> int:
        return self._stage("couriers", staging.stage_couriers(feed), ["object_id"], "update_ts",
                           "stg.couriers", version="update_ts")

    def stage_deliveries(self, feed: DataFrame, as_of: dt.datetime) -> int:
        n = self._stage("deliveries", staging.stage_deliveries(feed, as_of), ["object_id"],
                        None, None)
        self.cursors.save("stg.deliveries", {"as_of": as_of})
        return n

    def stage_all(self, sources: Sources, as_of: dt.datetime | None = None) -> DataFrame:
        """Run the nine staging loads once; report rows loaded per staged table.

        Both rank loads, the full copy and the page past the id cursor, write one table.
        """
        if as_of is None:
            as_of = max_value(sources.delivery_feed, "fetched_at") or DEFAULT_START
        loads = [
            ("ranks", lambda: self.stage_ranks(sources.bonus_ranks)),
            ("bonus_users", lambda: self.stage_bonus_users(sources.bonus_users)),
            ("outbox", lambda: self.stage_outbox(sources.bonus_outbox)),
            ("users", lambda: self.stage_documents("users", sources.user_docs)),
            ("restaurants", lambda: self.stage_documents("restaurants", sources.restaurant_docs)),
            ("orders", lambda: self.stage_documents("orders", sources.order_docs)),
            ("couriers", lambda: self.stage_couriers(sources.courier_feed)),
            ("deliveries", lambda: self.stage_deliveries(sources.delivery_feed, as_of)),
        ]
        counts = []
        for name, load in loads:
            counts.append((name, load()))
            self.release()
        self.stage_ranks_by_id(sources.bonus_ranks)
        return self.spark.createDataFrame(counts, "staged_table string, rows_loaded bigint")

    def staged(self, kind: str) -> DataFrame:
        return self.store.read(STAGED_TABLES[kind])

    # -- dimensions and fact ----------------------------------------------

    def _changed(self, kind: str, workflow: str) -> tuple[DataFrame, object]:
        """Staged rows written after the step's last load, and the position to save."""
        staged = self.staged(kind)
        cursor = self.cursors.integer(workflow, LOAD_ID, 0)
        if staged is None or not self._has_new(STAGED_TABLES[kind], cursor):
            return None, None
        batch = after(staged, LOAD_ID, cursor)
        return batch, max_value(batch, LOAD_ID)

    def load_users(self) -> None:
        batch, top = self._changed("users", "dds.users")
        if batch is None or top is None:
            return
        self._merge("dm_users", dds.user_rows(batch), ["user_id"], ["user_name", "user_login"])
        self.cursors.save("dds.users", {LOAD_ID: top})

    def load_restaurants(self) -> None:
        batch, top = self._changed("restaurants", "dds.restaurants")
        if batch is None or top is None:
            return
        self._merge("dm_restaurants", dds.restaurant_rows(batch), ["restaurant_id"],
                    ["restaurant_name", "active_from", "active_to"], version="active_from")
        self.cursors.save("dds.restaurants", {LOAD_ID: top})

    def _has_new(self, table: str, cursor: int) -> bool:
        """Whether ``table`` was written after load ``cursor``.

        Rows carry the number of the write that stored them (a table
        version, or the position in a log), so this needs no Spark job.
        """
        if table in (LANDINGS, ORDER_DATES):
            version = self.store.last_appended(table)
        else:
            version = self.store.version(table)
        return version is not None and version > cursor

    def _versions(self, tables: list[str]) -> dict[str, int]:
        return {name: self.store.version(name) or 0 for name in tables}

    def _new_inputs(self, workflow: str, tables: list[str]) -> bool:
        """Whether one of ``tables`` was written since the step saved their versions.

        Only then can rows that wait for them in ``pending`` be resolved.
        """
        return any(self._has_new(name, self.cursors.integer(workflow, name, 0)) for name in tables)

    def _landing_cursor(self, workflow: str, name: str, column: str):
        if column == LOAD_ID:
            return self.cursors.integer(workflow, name, 0)
        return self.cursors.timestamp(workflow, name, dt.datetime.min)

    def _new_landings(self, landings: DataFrame, workflow: str,
                      column: str) -> tuple[DataFrame, object]:
        cursor = self._landing_cursor(workflow, column, column)
        batch = after(landings, column, cursor)
        return batch, max_value(batch, column)

    def load_timestamps(self, landings: DataFrame, landing_column: str = "fetched_at") -> None:
        """Two inputs, two cursors: a source with no new rows keeps its cursor."""
        cursor = self.cursors.integer("dds.timestamps", "orders", 0)
        orders = self.store.read_appended(ORDER_DATES)
        if orders is None:
            orders = self.spark.createDataFrame([], f"final_status string, date timestamp_ntz, {LOAD_ID} long")
        land_cursor = self._landing_cursor("dds.timestamps", "deliveries", landing_column)
        if (self.has("dm_timestamps") and not self._has_new(ORDER_DATES, cursor)
                and landing_column == LOAD_ID and not self._has_new(LANDINGS, land_cursor)):
            return
        orders = self._materialize(after(orders, LOAD_ID, cursor)
                                   .select(F.struct("final_status", "date").alias("doc"), LOAD_ID))
        new_landings = self._materialize(after(landings, landing_column, land_cursor)
                                         .select("delivery_ts", landing_column))
        n_orders, top_orders = batch_stats(orders, LOAD_ID)
        n_landings, top_landings = batch_stats(new_landings, landing_column)
        if n_orders == 0 and n_landings == 0 and self.has("dm_timestamps"):
            return
        values = dds.timestamp_values(orders, new_landings)
        self._merge("dm_timestamps", dds.timestamp_rows(values), ["ts"])
        self.cursors.save("dds.timestamps", {"orders": top_orders, "deliveries": top_landings})

    def load_couriers(self) -> None:
        batch, top = self._changed("couriers", "dds.couriers")
        if batch is None or top is None:
            return
        rows, rejected = dds.courier_rows(batch)
        self._quarantine(rejected, "couriers")
        self._merge("dm_couriers", rows, ["courier_id"], ["courier_name"],
                    gone=rejected.select(F.col("row_key").alias("courier_id")))
        self.cursors.save("dds.couriers", {LOAD_ID: top})

    def load_deliveries(self, landings: DataFrame, landing_column: str = "fetched_at") -> None:
        """Newest landing per delivery: validated, resolved to its courier,
        and the order-to-delivery bridge refreshed for the orders it touches."""
        same_couriers = self.has("dm_deliveries") and not self._new_inputs("dds.deliveries", ["dm_couriers"])
        if (same_couriers and landing_column == LOAD_ID
                and not self._has_new(LANDINGS, self._landing_cursor("dds.deliveries", LOAD_ID, LOAD_ID))):
            return
        batch, top = self._new_landings(landings, "dds.deliveries", landing_column)
        if top is None and same_couriers:
            return
        again = self.pending_keys("delivery", "courier").toDF("delivery_id")
        if self.has("dm_deliveries") and not same_couriers:
            # Deliveries whose courier was taken out wait for them again.
            known = self.table("dm_couriers").select(F.col("courier_id").alias("courier_key"))
            again = again.unionByName(self.table("dm_deliveries").join(known, "courier_key", "left_anti")
                                      .select("delivery_id"))
        candidates = batch
        if self.has("dm_deliveries"):
            candidates = batch.unionByName(landings.join(again, "delivery_id", "left_semi"))
        candidates = candidates.select(*[c for c in landings.columns if c != LOAD_ID])
        latest = latest_per_key(candidates, ["delivery_id"], ["fetched_at"])
        stored = self.table("dm_deliveries").select("delivery_id", F.col("fetched_at").alias("stored_at"), "order_key")
        if self.has(LEFT_OUT):
            stored = stored.unionByName(self.store.read(LEFT_OUT).select(
                "delivery_id", F.col("fetched_at").alias("stored_at"), F.lit(None).cast("string").alias("order_key")))
        # ``old_order`` is the order the delivery stood under, if it had a row.
        latest = self._materialize(latest.join(stored.withColumnRenamed("order_key", "old_order"), "delivery_id", "left")
                                   .where("stored_at IS NULL OR fetched_at >= stored_at").drop("stored_at"))
        rows, pending, rejected = dds.delivery_rows(latest.drop("old_order"), self.table("dm_couriers"))
        self._quarantine(rejected, "deliveries")
        rows = self._materialize(rows)
        left_out = self._materialize(latest.select("delivery_id", "fetched_at").join(rows, "delivery_id", "left_anti"))
        touched = self._materialize(rows.select("order_key").unionByName(
            latest.where("old_order IS NOT NULL").select(F.col("old_order").alias("order_key"))).distinct())
        self._note_changes(touched)
        self._merge("dm_deliveries", rows, ["delivery_id"], gone=left_out)
        self._merge(LEFT_OUT, left_out, ["delivery_id"], gone=rows)
        self._replace_pending("delivery", pending, latest.select("delivery_id"))
        deliveries = self.table("dm_deliveries").join(touched, "order_key", "left_semi")
        if not self.has("order_delivery_bridge") or not touched.isEmpty():
            self._merge("order_delivery_bridge", dds.bridge_rows(deliveries), ["order_id"],
                        gone=touched.withColumnRenamed("order_key", "order_id"))
        self.cursors.save("dds.deliveries", {landing_column: top, **self._versions(["dm_couriers"])})

    def _new_menus(self, workflow: str) -> DataFrame | None:
        """Menus staged after the workflow's last load, also those of late versions (None without any)."""
        cursor = self.cursors.integer(workflow, LOAD_ID, 0)
        if (self.store.last_appended(MENUS) or 0) <= cursor:
            return None
        return self.store.read_appended(MENUS, cursor)

    def load_products(self) -> None:
        """Every restaurant version staged since the last load, as if each were its own run."""
        versions = self._new_menus("dds.products")
        if versions is None:
            return
        rows = self._materialize(dds.product_rows(versions, self.table("dm_restaurants")))
        self._merge("dm_products", rows, ["product_id"], version="active_from")
        self.cursors.save("dds.products", {LOAD_ID: self.store.last_appended(MENUS)})

    def load_menu_history(self) -> DataFrame:
        """Bring the products' history up to the menus staged, and return it.

        The ranges of every product in a new menu are built afresh from all of its
        menus, since a version that arrives late can split a range.
        """
        name = "menu_history"
        versions = self._new_menus("dds.menu_history")
        if versions is None and self.has(name):
            return self.store.read(name)
        menus = self.store.read_appended(MENUS)
        if menus is None:
            menus = self.spark.createDataFrame([], schemas.RESTAURANT_DOC)
        seen, stored = history.menu_sightings(menus), None
        if self.has(name):
            products = self._materialize(history.menu_sightings(versions).select("product_id").distinct())
            seen = seen.join(products, "product_id", "left_semi")
            stored = self._materialize(self.store.read(name).join(products, "product_id", "left_semi"))
        rows = self._materialize(history.value_ranges(seen))
        self._merge(name, rows, history.HISTORY_KEY, gone=stored)
        self.cursors.save("dds.menu_history", {LOAD_ID: self.store.last_appended(MENUS)})
        return self.store.read(name)

    def load_orders(self) -> None:
        """Resolve changed and pending orders, and those whose delivery changed."""
        staged = self.staged("orders")
        if staged is None:
            return
        # Orders that wait for a delivery come back with the changes that it causes.
        parents = {"dm_restaurants": "restaurant", "dm_users": "user", "dm_timestamps": "timestamp"}
        cursor = self.cursors.integer("dds.orders", LOAD_ID, 0)
        if (self.has("dm_orders") and not self._has_new(STAGED_TABLES["orders"], cursor)
                and self.cursors.integer("dds.orders", CHANGES, NOT_YET) == self._last_change()
                and not self._new_inputs("dds.orders", [*parents])):
            return
        # Neither the text nor the items of the documents are needed here.
        staged = staged.select("object_id", "update_ts", LOAD_ID, F.struct(
            "doc._id", "doc.final_status", "doc.restaurant", "doc.user", "doc.date").alias("doc"))
        bridge = self.table("order_delivery_bridge")
        came = [kind for table, kind in parents.items() if self._new_inputs("dds.orders", [table])]
        keys = (self.pending_keys("order", *came).withColumnRenamed("row_key", "object_id")
                .unionByName(self.changed_orders("dds.orders").select(F.col("order_key").alias("object_id")))
                .distinct())
        batch = staged
        if self.has("dm_orders"):
            batch = self._materialize(staged.join(keys.withColumn("_again", F.lit(True)), "object_id", "left")
                                      .where((F.col(LOAD_ID) > cursor) | F.col("_again")).select(*staged.columns))
        top = max_value(after(staged, LOAD_ID, cursor), LOAD_ID)
        if self.has("dm_orders") and batch.isEmpty():
            self.cursors.save("dds.orders", {CHANGES: self._last_change(), **self._versions([*parents])})
            return
        rows, pending = dds.order_rows(batch, self.table("dm_restaurants"), self.table("dm_users"),
                                       self.table("dm_timestamps"), bridge, self._materialize)
        if self.has("dm_orders"):
            # An order that lost its delivery, or another row it refers to, waits again.
            gone = self._materialize(self.table("dm_orders").select("order_key").join(
                pending.select(F.col("row_key").alias("order_key")), "order_key", "left_semi"))
            rows = self._materialize(changed_rows(self.table("dm_orders").drop("id"), rows, ["order_key"]))
            changes = self._materialize(rows.select("order_key").unionByName(gone))
            if not changes.isEmpty():
                self._note_changes(changes)
                self._merge("dm_orders", rows, ["order_key"], gone=gone)
        else:
            self._merge("dm_orders", rows, ["order_key"])
        self._replace_pending("order", pending, batch.select("object_id"))
        self.cursors.save("dds.orders", {LOAD_ID: top, CHANGES: self._last_change(), **self._versions([*parents])})

    def load_fact(self) -> None:
        """Fact lines of orders that changed, got a new bonus event, or wait
        in pending; each joined to the full other side."""
        outbox = self.staged("outbox")
        if outbox is None or not self.has("dm_orders"):
            return
        event_cursor = self.cursors.integer("dds.fct", "events", 0)
        if (self.has("fct_product_sales") and not self._has_new(STAGED_TABLES["outbox"], event_cursor)
                and self.cursors.integer("dds.fct", CHANGES, NOT_YET) == self._last_change()
                and not self._new_inputs("dds.fct", ["dm_products"])):
            return
        transactions = outbox.where(F.col("event_type") == "bonus_transaction")
        bonus = transactions.where(F.col("event_ts") > ts_literal(DEFAULT_START))
        new_events = after(transactions, LOAD_ID, event_cursor)
        event_top = max_value(new_events, LOAD_ID)
        if event_top is not None:
            reason = malformed_event_reason(new_events)
            self._quarantine(new_events.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
                F.lit("outbox").alias("source"), F.col("id").cast("string").alias("row_key"), "reason",
                F.col("event_ts").alias("arrived_at"), F.col("event_value").alias("row")), "outbox")
        orders, staged = self.table("dm_orders"), self.staged("orders").select(
            F.col("object_id").alias("order_key"), "doc._id", "doc.order_items")
        if not self.has("fct_product_sales"):
            keys = orders.select("order_key")  # all of them: nothing needs to be selected
        else:
            written_orders = (orders if self.cursors.integer("dds.fct", CHANGES, NOT_YET) == NOT_YET
                              else self.changed_orders("dds.fct")).select("order_key")
            new_event_orders = new_events.select("order_key").where(F.col("order_key").isNotNull())
            # Lines that wait for their bonus event come back with the event.
            came = ["product"] if self._new_inputs("dds.fct", ["dm_products"]) else []
            pending_orders = self.pending_keys("order_line", *came).toDF("order_key")
            keys = self._materialize(written_orders.unionByName(new_event_orders)
                                     .unionByName(pending_orders).distinct())
            if keys.isEmpty():
                self.cursors.save("dds.fct", {"events": event_top, CHANGES: self._last_change(),
                                              **self._versions(["dm_products"])})
                return
            orders, staged, bonus = (df.join(keys, "order_key", "left_semi") for df in (orders, staged, bonus))
        rows, pending = dds.fact_rows(dds.last_lines(staged), orders, self.table("dm_products"),
                                      dds.order_payments(bonus), self._materialize)
        key = ["order_sk", "product_sk"]
        if self.has("fct_product_sales"):
            stored = self.table("fct_product_sales").join(keys, "order_key", "left_semi")
            gone = self._materialize(stored.select("order_key", *key).join(rows, key, "left_anti"))
            rows = self._materialize(changed_rows(self.table("fct_product_sales"), rows, key))
            changes = self._materialize(rows.select("order_key").unionByName(gone.select("order_key")))
            if not changes.isEmpty():
                self._note_changes(changes)
                self._merge("fct_product_sales", rows, key, gone=gone)
        else:
            self._merge("fct_product_sales", rows, key)
        self._replace_pending("order_line", pending, keys)
        self.cursors.save("dds.fct", {"events": event_top, CHANGES: self._last_change(),
                                      **self._versions(["dm_products"])})

    def refresh_dds(self, sources: Sources, landings: DataFrame | None = None,
                    landing_column: str = "fetched_at") -> DataFrame:
        """Build the eight dds tables in dependency order; report row counts.

        Deliveries come from the landed courier API rows (``delivery_feed``,
        every fetch kept), read past a cursor on ``landing_column``.
        """
        for name in ("pending", "quarantine"):
            if not self.has(name):
                self.store.write(name, self.spark.createDataFrame([], TABLE_SCHEMAS[name]))
        for kind in EXPORTED:
            self.merge_batches(kind)
        landings = sources.delivery_feed if landings is None else landings
        self.load_users()
        self.load_restaurants()
        self.load_timestamps(landings, landing_column)
        self.load_couriers()
        self.release()
        if not self.has("dm_couriers"):
            self.store.write("dm_couriers", self.spark.createDataFrame([], schemas.DM_COURIERS))
        self.load_deliveries(landings, landing_column)
        self.release()
        self.load_products()
        for name in ("dm_users", "dm_restaurants", "dm_products"):
            if not self.has(name):
                self.store.write(name, self.spark.createDataFrame([], TABLE_SCHEMAS[name]))
        self.load_orders()
        self.release()
        self.load_fact()
        self.release()
        return self.row_counts(DDS_TABLES)

    def row_counts(self, names) -> DataFrame:
        frames = [self.table(n).select(F.lit(n).alias("table_name"),
                                       F.count(F.lit(1)).alias("row_count")) for n in names]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # -- marts ---------------------------------------------------------------

    def ledger_input(self) -> DataFrame:
        return marts.ledger_input(self.table("fct_product_sales"), self.table("dm_orders"),
                                  self.table("dm_deliveries"), self.table("dm_couriers"))

    def refresh_marts(self, as_of: dt.datetime, overwrite: bool = False) -> DataFrame:
        """Recompute both marts from the full dds history and upsert them
        (or replace them with ``overwrite``); the run time becomes the cursor."""
        # Changes are logged from the first fact on; until then the marts have no position.
        position = self._last_change() if self.has("fct_product_sales") else None
        ledger = self._valid_ledger(marts.courier_ledger(self.ledger_input()))
        settlement = marts.restaurant_settlement(self.table("fct_product_sales"),
                                                 self.table("dm_orders"),
                                                 self.table("dm_restaurants"))
        if overwrite:
            self.store.write("dm_courier_ledger", ledger)
            self.store.write("dm_settlement_report", settlement)
        else:
            self._merge("dm_courier_ledger", ledger, marts.LEDGER_KEY)
            self._merge("dm_settlement_report", settlement, marts.SETTLEMENT_KEY)
        self.cursors.save("cdm.dm_courier_ledger", {"as_of": as_of, CHANGES: position})
        self.cursors.save("cdm.dm_settlement_report", {"as_of": as_of, CHANGES: position})
        counts = self.row_counts(["dm_courier_ledger", "dm_settlement_report"])
        return counts.select(F.col("table_name").alias("mart"),
                             F.col("row_count").alias("rows_written"),
                             F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("cursor_value"))

    def refresh_ledger_groups(self) -> None:
        """Recompute the courier-months that changed orders belong to now or
        belonged to before.  One that has no orders left keeps its last row."""
        if not self.has("fct_product_sales"):
            return
        workflow, position, inputs = "cdm.dm_courier_ledger", self._last_change(), self.ledger_input()
        if self.cursors.integer(workflow, CHANGES, NOT_YET) == NOT_YET:
            self.store.write("dm_courier_ledger", self._valid_ledger(marts.courier_ledger(inputs)))
        else:
            changed = self._materialize(self.changed_orders(workflow))
            if changed.isEmpty():
                return
            touched = self.table("dm_orders").join(changed, "order_key", "left_semi").select(
                F.col("id").alias("order_sk"))
            groups = self._materialize(
                inputs.join(touched, "order_sk", "left_semi").select(*marts.LEDGER_KEY)
                .unionByName(changed.where("old_courier IS NOT NULL").select(
                    F.col("old_courier").alias("courier_id"),
                    F.year("old_ts").cast("smallint").alias("settlement_year"),
                    F.month("old_ts").cast("smallint").alias("settlement_month"))).distinct())
            rows = marts.courier_ledger(inputs.join(groups, marts.LEDGER_KEY, "left_semi"))
            self._merge("dm_courier_ledger", self._valid_ledger(rows), marts.LEDGER_KEY)
        self.cursors.save(workflow, {CHANGES: position})

    def refresh_settlement_groups(self) -> None:
        """Recompute the restaurant-days that changed orders belong to now or
        belonged to before.  One that has no orders left keeps its last row."""
        if not self.has("fct_product_sales"):
            return
        workflow, position = "cdm.dm_settlement_report", self._last_change()
        fact, restaurants = self.table("fct_product_sales"), self.table("dm_restaurants")
        orders = self.table("dm_orders").withColumn("settlement_date", F.to_date("order_ts"))
        if self.cursors.integer(workflow, CHANGES, NOT_YET) == NOT_YET:
            self.store.write("dm_settlement_report",
                             marts.restaurant_settlement(fact, orders.drop("settlement_date"), restaurants))
        else:
            changed = self._materialize(self.changed_orders(workflow))
            if changed.isEmpty():
                return
            now = orders.join(changed, "order_key", "left_semi").select(
                F.col("restaurant_key").alias("restaurant_id"), "settlement_date")
            groups = self._materialize(now.unionByName(changed.where("old_restaurant IS NOT NULL").select(
                F.col("old_restaurant").alias("restaurant_id"),
                F.to_date("old_ts").alias("settlement_date"))).distinct())
            affected = orders.join(groups.withColumnRenamed("restaurant_id", "restaurant_key"),
                                   ["restaurant_key", "settlement_date"], "left_semi").drop("settlement_date")
            self._merge("dm_settlement_report", marts.restaurant_settlement(fact, affected, restaurants),
                        marts.SETTLEMENT_KEY)
        self.cursors.save(workflow, {CHANGES: position})

    def refresh_names(self) -> None:
        """Take over new names of couriers and restaurants into mart rows that nothing else changed."""
        for mart, dimension, key, name in (
                ("dm_courier_ledger", "dm_couriers", "courier_id", "courier_name"),
                ("dm_settlement_report", "dm_restaurants", "restaurant_id", "restaurant_name")):
            version = self.store.version(dimension) or 0
            if self.cursors.integer(f"cdm.{mart}", "names", 0) == version:
                continue
            names = self.table(dimension).select(key, F.col(name).alias("_name"))
            rows = self.table(mart)
            renamed = self._materialize(rows.join(names, key).where(~F.col(name).eqNullSafe(F.col("_name")))
                                        .withColumn(name, F.col("_name")).select(*rows.columns))
            if not renamed.isEmpty():
                self._merge(mart, renamed, marts.LEDGER_KEY if key == "courier_id" else marts.SETTLEMENT_KEY)
            self.cursors.save(f"cdm.{mart}", {"names": version})

    def load_marts(self, as_of: dt.datetime) -> None:
        """Bring both marts up to date by recomputing only the groups that changed."""
        self.refresh_ledger_groups()
        self.refresh_settlement_groups()
        self.refresh_names()
        for mart in ("dm_courier_ledger", "dm_settlement_report"):
            self.cursors.save(f"cdm.{mart}", {"as_of": as_of})

    def _valid_ledger(self, ledger: DataFrame) -> DataFrame:
        """Ledger rows that keep every rule; the others go to quarantine, or
        stop the load in fail mode."""
        valid, rejected = split_by_rules(self._materialize(ledger), marts.ledger_rules())
        self._quarantine(rejected.select(
            F.lit("courier_ledger").alias("source"), F.concat_ws("/", *marts.LEDGER_KEY).alias("row_key"), "reason",
            F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
            F.to_json(F.struct(*ledger.columns)).alias("row")), "courier ledger")
        return valid

    # -- user-defined loads -----------------------------------------------------

    def incremental_load(self, workflow: str, source: DataFrame, cursor_column: str,
                         transform, table: str, key: list[str],
                         update_columns: list[str] | None = None,
                         version: str | None = None) -> int:
        """Load any ``transform`` (a ``DataFrame -> DataFrame`` function) of the
        source rows past the workflow's cursor into ``table``, upserted by
        ``key``; the cursor (the largest ``cursor_column`` read) is saved after
        the write.  Returns the number of source rows read."""
        saved = self.cursors.settings(workflow).get(cursor_column)
        position = None
        if saved is not None:
            position = int(saved) if saved.lstrip("-").isdigit() else parse_cursor_ts(saved)
        rows = self._materialize(after(source, cursor_column, position))
        n, top = batch_stats(rows, cursor_column)
        if n == 0:
            return 0
        self._merge(table, transform(rows), key, update_columns, version)
        self.cursors.save(workflow, {cursor_column: top})
        return n

    # -- whole runs ------------------------------------------------------------

    def run(self, sources: Sources, as_of: dt.datetime | None = None) -> DataFrame:
        """Staging, dds and both marts in order; returns the courier ledger."""
        if as_of is None:
            as_of = max_value(sources.delivery_feed, "fetched_at") or DEFAULT_START
        with self.one_run():
            self.stage_all(sources, as_of)
            self.refresh_dds(sources)
            self.load_marts(as_of)
        return self.table("dm_courier_ledger")
