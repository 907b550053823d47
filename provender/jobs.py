"""Runnable jobs: each takes a session and the folder holding the raw tables
(``<folder>/<name>.parquet``) and returns its result as a DataFrame.

Jobs over the warehouse run a full load into a fresh folder under the
session's checkpoint root the first time they are asked for a given input
folder in a session.  Later calls reuse that warehouse until an input file
changes, which starts a full load into another fresh folder.
``warehouse_full_load`` and ``stage_all_sources`` always start from an empty
warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender import schemas
from provender.functions.calendar import DEFAULT_START, format_cursor_ts
from provender.operators.cursors import batch_with_ties, max_value
from provender.operators.quality import FAIL, QUARANTINE, rule_counts
from provender.operators.upsert import conform
from provender.operators.versions import latest_with_counts
from provender.plans import accounts, behaviour, checks, constraints, dds, loyalty, marts, payouts, reports, staging, trace
from provender.plans.warehouse import Warehouse
from provender.session import checkpoint_root, new_run_folder
from provender.sources.tables import SOURCE_NAMES, Sources, read_table

_LOADED: dict[tuple[str, str], tuple[Warehouse, int | None]] = {}

LEDGER_COLUMNS = ["courier_id", "courier_name", "settlement_year", "settlement_month",
                  "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                  "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]


def run_time(sources: Sources) -> dt.datetime:
    """The run time of a load over a snapshot: its latest courier API fetch."""
    return max_value(sources.delivery_feed, "fetched_at") or DEFAULT_START


def fresh_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, label))


def source_state(spark: SparkSession, folder: str) -> int | None:
    """A checksum of the input files' names, sizes and times; their content is not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{folder.rstrip('/')}/{name}.parquet" for name in SOURCE_NAMES]))
    return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()[0]


def loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The session's warehouse of ``folder``, holding all that its files hold now.

    Changed files are loaded from the start: past the saved cursors, late and
    corrected rows would be missed, and rows that left the files would stay.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    state = source_state(spark, folder)
    wh, loaded = _LOADED.get(key, (None, None))
    if wh is None or loaded != state:
        sources = Sources.read(spark, folder)
        wh = fresh_warehouse(spark)
        wh.run(sources, run_time(sources))
        _LOADED[key] = wh, state
    return wh


# -- entry points ------------------------------------------------------------------

def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sources to staging, dds and both marts from an empty warehouse;
    returns the courier ledger."""
    sources = Sources.read(spark, folder)
    wh = fresh_warehouse(spark)
    return wh.run(sources, run_time(sources)).select(*LEDGER_COLUMNS)


def guarded_full_load(spark: SparkSession, folder: str, mode: str = QUARANTINE) -> DataFrame:
    """A full load that no row breaking a constraint gets through; returns the rejected rows.

    One row (target, row_key, rule) per table, row and rule it broke.  In fail
    mode the first of them stops the load.  A repeated key, natural or
    surrogate, stops it in both modes.  A stopped load leaves no table behind.
    """
    sources = Sources.read(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "guarded"), mode=mode)
    with wh.one_run():
        wh.run(sources, run_time(sources))
        checks.enforce_empty(repeated_keys(wh), "repeated keys")
    return constraints.rejected_rows(wh.table("quarantine"))


def stage_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All nine staging loads from default cursors; rows loaded per staged table."""
    sources = Sources.read(spark, folder)
    return fresh_warehouse(spark, "staging").stage_all(sources, run_time(sources))


def dds_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the eight dds tables after a full load."""
    from provender.plans.warehouse import DDS_TABLES
    return loaded_warehouse(spark, folder).row_counts(DDS_TABLES)


def mart_refresh(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                 overwrite: bool = False) -> DataFrame:
    """Recompute both marts over the loaded dds tables and save the run time."""
    wh = loaded_warehouse(spark, folder)
    as_of = as_of or run_time(Sources.read(spark, folder))
    return wh.refresh_marts(as_of, overwrite)


# -- staged tables -------------------------------------------------------------------

def _staged(spark: SparkSession, folder: str, kind: str, cols: list[str]) -> DataFrame:
    return loaded_warehouse(spark, folder).staged(kind).select(*cols)


def stage_bonus_ranks(spark, folder):
    return _staged(spark, folder, "ranks", ["id", "name", "bonus_percent", "min_payment_threshold"])


def stage_bonus_users(spark, folder):
    return _staged(spark, folder, "bonus_users", ["id", "order_user_id"])


def stage_bonus_outbox(spark, folder):
    return _staged(spark, folder, "outbox", ["id", "event_ts", "event_type", "event_value"])


def stage_user_documents(spark, folder):
    return _staged(spark, folder, "users", ["object_id", "object_value", "update_ts"])


def stage_restaurant_documents(spark, folder):
    return _staged(spark, folder, "restaurants", ["object_id", "object_value", "update_ts"])


def stage_order_documents(spark, folder):
    return _staged(spark, folder, "orders", ["object_id", "object_value", "update_ts"])


def stage_couriers(spark, folder):
    return _staged(spark, folder, "couriers", ["object_id", "object_value", "update_ts"])


def stage_deliveries_lookback(spark, folder):
    return _staged(spark, folder, "deliveries", ["object_id", "object_value", "update_ts"])


def stage_bonus_ranks_by_id_cursor(spark: SparkSession, folder: str, limit: int = 1) -> DataFrame:
    """One run of the keyset rank load from an empty cursor."""
    wh = fresh_warehouse(spark, "ranks")
    return wh.stage_ranks_by_id(read_table(spark, folder, "bonus_ranks"), limit)


def load_cursor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Saved positions of the outbox and document loads after a full load."""
    wh = loaded_warehouse(spark, folder)
    rows = [("outbox", str(wh.cursors.integer("stg.outbox", "id"))),
            ("users", format_cursor_ts(wh.cursors.timestamp("stg.users", "update_ts"))),
            ("restaurants", format_cursor_ts(wh.cursors.timestamp("stg.restaurants", "update_ts"))),
            ("orders", format_cursor_ts(wh.cursors.timestamp("stg.orders", "update_ts")))]
    return spark.createDataFrame(rows, "workflow_key string, cursor_value string")


def document_batch_with_ties(spark: SparkSession, folder: str,
                             cursor: dt.datetime = DEFAULT_START, limit: int = 10000) -> DataFrame:
    docs = read_table(spark, folder, "order_docs")
    batch, _ = batch_with_ties(docs, "update_ts", cursor, limit)
    return batch.select("_id", "final_status", "update_ts")


def backlog_catchup(spark: SparkSession, folder: str, limit: int = 10000,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Drain the order backlog in limited batches, saving the cursor after each.

    A batch is stored together with its cursor; all are merged into the staged orders at the end.
    Give the ``warehouse`` of a stopped run to go on from its cursor.
    """
    docs = read_table(spark, folder, "order_docs")
    wh = warehouse or fresh_warehouse(spark, "backlog")
    batches = []
    while True:
        cursor = wh.cursors.timestamp("stg.orders", "update_ts")
        batch, bound = batch_with_ties(docs, "update_ts", cursor, limit)
        if bound is None:
            break
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.min("update_ts").alias("lo")).collect()[0]
        with wh.one_run():
            wh.stage_documents("orders", batch, merge=False)
        batches.append((len(batches) + 1, stats["n"], stats["lo"], bound))
    wh.merge_batches("orders")
    return spark.createDataFrame(
        batches, "batch_no int, rows bigint, first_ts timestamp_ntz, last_ts timestamp_ntz")


# -- dimensions and fact ---------------------------------------------------------------

def _dds(spark, folder, table, cols):
    return loaded_warehouse(spark, folder).table(table).select(*cols)


def dim_users(spark, folder):
    return _dds(spark, folder, "dm_users", schemas.DM_USERS.names)


def dim_restaurants(spark, folder):
    return _dds(spark, folder, "dm_restaurants", schemas.DM_RESTAURANTS.names)


def dim_timestamps(spark, folder):
    return _dds(spark, folder, "dm_timestamps", schemas.DM_TIMESTAMPS.names)


def dim_couriers(spark, folder):
    return _dds(spark, folder, "dm_couriers", schemas.DM_COURIERS.names)


def dim_deliveries(spark, folder):
    return _dds(spark, folder, "dm_deliveries",
                ["id", "delivery_id", "courier_key", "courier_id", "address", "delivery_ts",
                 "rate", "tip_sum"])


def dim_products(spark, folder):
    return _dds(spark, folder, "dm_products", schemas.DM_PRODUCTS.names)


def restaurant_menu_history(spark: SparkSession, folder: str) -> DataFrame:
    """Names, prices and restaurants of each product over time."""
    wh = loaded_warehouse(spark, folder)
    with wh.one_run():
        return wh.load_menu_history()


def order_delivery_bridge(spark, folder):
    return _dds(spark, folder, "order_delivery_bridge", ["order_id", "delivery_id", "delivery_count"])


def dim_orders(spark, folder):
    return _dds(spark, folder, "dm_orders",
                ["id", "order_key", "order_status", "restaurant_key", "user_key", "order_ts",
                 "delivery_key"])


FACT_COLUMNS = ["order_key", "product_id", "count", "price", "total_sum", "bonus_payment",
                "bonus_grant"]


def order_amounts(wh: Warehouse) -> DataFrame:
    """Every order with the number and exact total of its fact lines."""
    totals = wh.table("fct_product_sales").groupBy("order_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_sum").cast("decimal(38,5)").alias("amount"))
    return (wh.table("dm_orders").select("order_key", "order_status").join(totals, "order_key", "left")
            .withColumn("lines", F.coalesce("lines", F.lit(0)).cast("long")))


def fact_product_sales(spark, folder):
    return _dds(spark, folder, "fct_product_sales", FACT_COLUMNS)


def pending_unmatched_rows(spark, folder):
    return _dds(spark, folder, "pending", ["source", "row_key", "missing"])


def pending_backlog_report(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                           max_age: dt.timedelta | None = None) -> DataFrame:
    """Size and age of the pending rows; with ``max_age`` the older ones expire
    to quarantine."""
    wh = loaded_warehouse(spark, folder)
    if as_of is None:
        as_of = max_value(read_table(spark, folder, "order_docs"), "update_ts")
    before = wh._materialize(wh.table("pending"))
    expired = wh.expire_pending(as_of, max_age)
    expired_counts = expired.groupBy("source", "missing").agg(F.count(F.lit(1)).alias("expired"))
    return (before.groupBy("source", "missing")
            .agg(F.count(F.lit(1)).alias("pending"), F.min("arrived_at").alias("oldest"))
            .join(expired_counts, ["source", "missing"], "left")
            .select("source", "missing", "pending", "oldest",
                    F.coalesce("expired", F.lit(0)).cast("long").alias("expired")))


# -- marts -----------------------------------------------------------------------------------

def courier_ledger(spark, folder):
    return _dds(spark, folder, "dm_courier_ledger", LEDGER_COLUMNS)


def courier_ledger_per_order(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder)
    ledger = marts.courier_ledger_per_order(wh.ledger_input())
    wh._merge("dm_courier_ledger_per_order", ledger, marts.LEDGER_KEY)
    return wh.store.read("dm_courier_ledger_per_order").select(*LEDGER_COLUMNS)


def restaurant_settlement(spark, folder):
    return _dds(spark, folder, "dm_settlement_report", schemas.SETTLEMENT.names)


def payout_register(spark: SparkSession, folder: str) -> DataFrame:
    """Every payout of both marts, written and numbered in report order."""
    return payouts.write_register(courier_ledger(spark, folder), restaurant_settlement(spark, folder),
                                  new_run_folder(spark, "payout-register"))


def loyalty_rank_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per bonus account: spending on closed orders, the rank it earns and the rank on record."""
    checkpoint_root(spark)
    raw = Sources.read(spark, folder)
    return loyalty.rank_review(raw.bonus_ranks, raw.bonus_users, raw.bonus_outbox, raw.order_docs)


def settlement_revenue_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of closed orders by whether, and if not why, it is missing from the settlement."""
    wh = loaded_warehouse(spark, folder)
    return trace.revenue_trace(read_table(spark, folder, "order_docs"), wh.table("dm_orders"), wh.table("dm_products"),
                               wh.table("fct_product_sales"))


def ledger_method_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Payout per courier-month under the line ledger and the per-order ledger."""
    return marts.ledger_method_gap(loaded_warehouse(spark, folder).ledger_input())


def ledger_tier_audit(spark: SparkSession, folder: str) -> DataFrame:
    return marts.ledger_tier_audit(loaded_warehouse(spark, folder).ledger_input())


def validate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per ledger rule, zero counts included, before writing."""
    wh = loaded_warehouse(spark, folder)
    ledger = marts.courier_ledger(wh.ledger_input())
    counts = rule_counts(ledger, marts.ledger_rules())
    dupes = (ledger.groupBy(*marts.LEDGER_KEY).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations"))
             .select(F.lit("unique").alias("rule"), "violations"))
    return counts.unionByName(dupes)


def validate_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated natural keys and surrogate ids of the loaded tables; any of them is an error."""
    return checks.enforce_empty(repeated_keys(loaded_warehouse(spark, folder)), "repeated keys")


def repeated_keys(wh: Warehouse) -> DataFrame:
    t = wh.table
    return checks.unique_key_violations({
        "dm_users": (t("dm_users"), [["user_id"], ["id"]]),
        "dm_restaurants": (t("dm_restaurants"), [["restaurant_id"], ["id"]]),
        "dm_timestamps": (t("dm_timestamps"), [["ts"], ["id"]]),
        "dm_couriers": (t("dm_couriers"), [["courier_id"], ["id"]]),
        "dm_deliveries": (t("dm_deliveries"), [["delivery_id"], ["id"]]),
        "dm_products": (t("dm_products"), [["product_id"], ["id"]]),
        "dm_orders": (t("dm_orders"), [["order_key"], ["id"]]),
        "fct_product_sales": (t("fct_product_sales"), [["order_key", "product_id"]]),
        "dm_courier_ledger": (t("dm_courier_ledger"), [marts.LEDGER_KEY, ["id"]]),
        "dm_settlement_report": (t("dm_settlement_report"), [marts.SETTLEMENT_KEY]),
    })


# -- raw-source jobs -----------------------------------------------------------------------

def _sources(spark, folder) -> Sources:
    return Sources.read(spark, folder)


def bonus_account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Running balance of every bonus account, and where recorded balances disagree with it."""
    checkpoint_root(spark)
    return accounts.account_statement(read_table(spark, folder, "bonus_outbox"))


def order_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay in each status of each restaurant, and where they end."""
    checkpoint_root(spark)
    return behaviour.order_stage_times(read_table(spark, folder, "order_docs"))


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who keep ordering, and what they spend, by month of first order."""
    return behaviour.user_retention_cohorts(read_table(spark, folder, "order_docs"))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products ordered together at each restaurant, against chance."""
    return behaviour.product_pairs(read_table(spark, folder, "order_docs"))


def latest_version_per_key(spark, folder):
    docs = read_table(spark, folder, "order_docs").select("_id", "final_status", "update_ts")
    return latest_with_counts(docs, ["_id"], "update_ts")


def unnest_order_items(spark, folder):
    latest = reports.newest_orders(read_table(spark, folder, "order_docs").select(
        "_id", "order_items", "update_ts"))
    return dds.order_lines(latest)


def parse_bonus_transactions(spark, folder):
    from provender.functions.documents import parse_bonus_transactions as parse
    return parse(read_table(spark, folder, "bonus_outbox"))


def quarantine_malformed_events(spark: SparkSession, folder: str, mode: str = QUARANTINE) -> DataFrame:
    """Bonus transactions that cannot be loaded, with the reason; they are set
    aside in the warehouse's quarantine table (or stop the load in fail mode)."""
    found = checks.malformed_events(read_table(spark, folder, "bonus_outbox"))
    loaded_warehouse(spark, folder).set_aside(found.select(
        F.lit("outbox").alias("source"), F.col("id").cast("string").alias("row_key"), "reason",
        F.col("event_ts").alias("arrived_at"), F.lit(None).cast("string").alias("row")),
        "outbox", mode)
    return found


def delivery_lookback_merge(spark, folder):
    return staging.merge_landings(read_table(spark, folder, "delivery_feed"))


def validate_delivery_ranges(spark, folder):
    return checks.delivery_range_violations(read_table(spark, folder, "delivery_feed"))


def validate_references(spark, folder):
    s = _sources(spark, folder)
    return checks.broken_references(s.order_docs, s.delivery_feed, s.courier_feed)


def validate_required_columns(spark: SparkSession, folder: str, mode: str = QUARANTINE) -> DataFrame:
    """Null counts of the required columns; offending rows are set aside with
    a reason (or stop the load in fail mode)."""
    s = _sources(spark, folder)
    if mode == FAIL:
        checks.enforce_empty(checks.required_column_nulls(s).where("null_rows > 0"), "required columns")
    wh = loaded_warehouse(spark, folder)
    for table in checks.REQUIRED_COLUMNS:
        wh.set_aside(checks.rows_missing_required(getattr(s, table), table), table, mode)
    return checks.required_column_nulls(s)


def data_quality_summary(spark, folder):
    return checks.data_quality_summary(_sources(spark, folder))


def conform_to_target_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Landed deliveries conformed to the staged delivery schema, which has
    widened ``rate`` and an added nullable ``note`` column."""
    feed = read_table(spark, folder, "delivery_feed")
    return conform(feed, STAGED_DELIVERY_V2, defaults={"source_system": "courier_api"})


# Staged delivery schema after a widening of ``rate`` and two added columns:
# a nullable note and the name of the source system (with a default).
STAGED_DELIVERY_V2 = schemas.StructType(
    [f if f.name != "rate" else schemas.StructField("rate", schemas.LongType(), True)
     for f in schemas.DELIVERY_FEED.fields]
    + [schemas.StructField("note", schemas.StringType(), True),
       schemas.StructField("source_system", schemas.StringType(), True)])


def courier_monthly_delivery_stats(spark, folder):
    s = _sources(spark, folder)
    return reports.courier_monthly_delivery_stats(s.delivery_feed, s.courier_feed)


def order_status_daily_counts(spark, folder):
    return reports.order_status_daily_counts(read_table(spark, folder, "order_docs"))


def late_arrival_profile(spark, folder):
    s = _sources(spark, folder)
    return reports.late_arrival_profile(s.order_docs, s.bonus_outbox, s.delivery_feed)


def bonus_order_reconciliation(spark, folder):
    s = _sources(spark, folder)
    return reports.bonus_order_reconciliation(s.order_docs, s.bonus_outbox)


def approx_distinct_users_per_restaurant_month(spark, folder):
    return reports.approx_distinct_users_per_restaurant_month(read_table(spark, folder, "order_docs"))


def approx_delivery_time_quantiles(spark, folder):
    s = _sources(spark, folder)
    return reports.approx_delivery_time_quantiles(s.order_docs, s.delivery_feed)


def approx_top_products_per_month(spark, folder):
    return reports.top_products_per_month(read_table(spark, folder, "order_docs"))
