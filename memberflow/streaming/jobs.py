"""``foreachBatch`` jobs: occupancy, hourly sales, sale settlement and member edits.

Each micro-batch runs the batch operator on its rows and stores the result
through the commit log (``BatchLog``), keyed by batch id, so a batch replayed
after a restart is skipped and never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from memberflow.functions.parsing import day_first_date
from memberflow.operators import carts as C
from memberflow.operators import stock as K
from memberflow.operators import visits as V
from memberflow.operators.visits import hourly_occupancy
from memberflow.plans.billing import judge_payment_requests, number_payments
from memberflow.plans.people import merge_member_edits
from memberflow.schemas import MONEY
from memberflow.sources.tables import load_table
from memberflow.streaming.batches import BatchLog, latest_per_key
from memberflow.streaming.feeds import read_feed, start_batches
from memberflow.streaming.visits import Roster, people_now, settle_days


def start_occupancy(spark: SparkSession, feed_folder: str, members: Roster, output: str, checkpoint: str,
                    lateness: str = "4 days", available_now: bool = True) -> StreamingQuery:
    """Hourly occupancy from the member door feed.  A day's visits are settled in
    one micro-batch, so its 24 counts are written once, complete."""
    log = BatchLog(spark, output)

    def handle(batch: DataFrame, batch_id: int):
        if log.is_committed(batch_id):
            return
        due, tables = settle_days(spark, log, batch, "member_id", lateness)
        log.write_batch(batch_id, tables | {"occupancy": hourly_occupancy(V.member_visits(due, people_now(members)))})

    return start_batches(read_feed(spark, feed_folder, "attendance_events"), handle, checkpoint, available_now)


def read_occupancy(spark: SparkSession, output: str) -> DataFrame | None:
    df = BatchLog(spark, output).read("occupancy")
    return None if df is None else latest_per_key(df, ["hour_start"])


def start_sales_settlement(spark: SparkSession, feed_folder: str, tables_root: str, output: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None
                           ) -> StreamingQuery:
    """Settle sale headers as they arrive, in ``sale_id`` order, carrying the
    closing stock of each micro-batch into the next.

    The feed must deliver sales in ``sale_id`` order; a sale's cart clicks must
    be stored when its header arrives.  Clicks, prices and stock items are read
    from ``tables_root`` for each batch, so later ones count; items that the
    carried stock does not know start with their stored servings.  Each batch
    writes its verdicts, its sales and the closing stock.
    """
    log = BatchLog(spark, output)

    def handle(batch: DataFrame, batch_id: int):
        if log.is_committed(batch_id):
            return
        cart_events, inventory, products = (load_table(spark, tables_root, name)
                                            for name in ("cart_events", "inventory", "custom_products"))
        headers = batch.select("sale_id", "ts", "staff_name", "payment_method")
        opening, carried = K.opening_stock(inventory), log.latest("closing_stock")
        if carried is not None:
            opening = carried.select("item_id", "stock").unionByName(opening.join(carried, "item_id", "left_anti"))
        clicks = cart_events.join(headers.select("sale_id"), "sale_id", "left_semi")
        verdicts, closing = K.settle_sales(headers, C.resolve_carts(clicks), inventory, products, opening)
        sales = C.sales(headers, C.sale_lines(clicks, headers, inventory, products))
        log.write_batch(batch_id, {"verdicts": verdicts, "sales": sales,
                                   "closing_stock": closing.select("item_id", "stock")})

    headers = read_feed(spark, feed_folder, "sale_headers", max_files_per_trigger)
    return start_batches(headers, handle, checkpoint, available_now)


def read_settlement(spark: SparkSession, output: str) -> DataFrame | None:
    df = BatchLog(spark, output).read("verdicts")
    return None if df is None else df.drop("batch_id")


def start_hourly_sales(spark: SparkSession, feed_folder: str, tables_root: str, output: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count and price sales by clock hour as their headers arrive.

    Each micro-batch prices its own sales from the clicks and prices stored
    under ``tables_root`` at that time and writes its share of every hour.
    """
    log = BatchLog(spark, output)

    def handle(batch: DataFrame, batch_id: int):
        if log.is_committed(batch_id):
            return
        cart_events, inventory, products = (load_table(spark, tables_root, name)
                                            for name in ("cart_events", "inventory", "custom_products"))
        lines = C.sale_lines(cart_events, batch, inventory, products)
        priced = batch.join(C.sale_totals(lines), "sale_id", "left")
        log.write_batch(batch_id, {"hourly_sales": priced.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"))})

    return start_batches(read_feed(spark, feed_folder, "sale_headers", max_files_per_trigger), handle, checkpoint, available_now)


def read_hourly_sales(spark: SparkSession, output: str) -> DataFrame | None:
    parts = BatchLog(spark, output).read("hourly_sales")
    return None if parts is None else parts.groupBy("hour_start").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


def start_member_changes(spark: SparkSession, feed_folder: str, members: DataFrame, output: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge the member edit feed into the members table, one new table version
    per micro-batch; a restart applies each edit exactly once."""
    log = BatchLog(spark, output)

    def handle(batch: DataFrame, batch_id: int):
        if log.is_committed(batch_id):
            return
        base = log.latest("members")
        merged = merge_member_edits(base if base is not None else members, batch)
        log.write_batch(batch_id, {"members": merged})

    edits = read_feed(spark, feed_folder, "member_edits", max_files_per_trigger)
    return start_batches(edits, handle, checkpoint, available_now)


def read_members(spark: SparkSession, output: str, members: DataFrame) -> DataFrame:
    latest = BatchLog(spark, output).latest("members")
    return members if latest is None else latest


def start_payment_ledger(spark: SparkSession, feed_folder: str, tables_root: str, output: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record payment requests in the ledger as they arrive, each once, however often it is delivered.

    The members are read again for each batch, so people who register meanwhile
    can pay.  Accepted requests are numbered after the whole ledger; refused ones
    are written with their reason.
    """
    log = BatchLog(spark, output)

    def handle(batch: DataFrame, batch_id: int):
        if log.is_committed(batch_id):
            return
        recorded = log.read("ledger")
        requests = batch.dropDuplicates(["request_id"])
        top = load_table(spark, tables_root, "payments").agg(F.max("_seq")).first()[0] or 0
        if recorded is not None:
            requests = requests.join(recorded.select("request_id"), "request_id", "left_anti")
            top = max(top, recorded.agg(F.max("_seq")).first()[0] or 0)
        judged = judge_payment_requests(requests, load_table(spark, tables_root, "members"))
        accepted = F.col("reject_reason").isNull()
        log.write_batch(batch_id, {"ledger": number_payments(judged.where(accepted), top),
                                   "rejects": judged.where(~accepted).select("request_id", "member_id", "reject_reason")})

    return start_batches(read_feed(spark, feed_folder, "payment_requests", max_files_per_trigger), handle, checkpoint, available_now)


def read_payment_ledger(spark: SparkSession, output: str) -> DataFrame | None:
    """The ledger rows added so far, with typed dates and totals."""
    rows = BatchLog(spark, output).read("ledger")
    return None if rows is None else rows.drop("batch_id").withColumns({"date": day_first_date("date"), "total": F.col("total").cast(MONEY)})
