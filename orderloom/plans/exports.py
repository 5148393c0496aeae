"""One export run per store, and the jobs that look at its outputs.

A run:

1. reads the ledger as of now (existing rows plus committed runs);
2. builds the pending order lines and writes them once under the run's work
   folder, which fixes the run's data and cuts lineage: the three feeds and
   the ledger rows all read this copy, and a retry of the run reuses it;
3. opens only with at least ``min_pending_lines`` pending lines;
4. writes the warehouse, order-report and payments feeds under
   ``feed/<name>/store=<store>/run_id=<run_id>``, replacing any copy a stopped
   attempt left;
5. stages the ledger rows, then commits them in one atomic append -- last,
   after every feed succeeded.  A run_id that is already committed is not
   exported or committed again.

Only the run's counts travel to the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions import as_decimal
from orderloom.operators import feeds as feed_ops
from orderloom.operators import lookups
from orderloom.operators.eav import flatten_attributes
from orderloom.operators.ledger_rows import (
    RECORDED_TYPES,
    line_ledger_rows,
    recorded_statuses,
    subscription_rows,
    with_sequence,
)
from orderloom.operators.lines import (
    FLAT_SHIPPING_SKU,
    exportable_items,
    open_lines,
    order_context,
    order_headers,
    order_lines,
    pending_order_attributes,
    with_attributes,
)
from orderloom.profiles import CA, US, StoreProfile
from orderloom.schemas import LEDGER_COLUMNS
from orderloom.session import materialize, shared_work_root
from orderloom.sources import fs
from orderloom.sources.feed_sink import feed_path, read_feed, write_feed
from orderloom.sources.ledger_store import LedgerStore
from orderloom.sources.shop import Shop, read_shop
from orderloom.sources.snapshot import stage_snapshot, table_counts

DEFAULT_RUN_TS = dt.datetime(2024, 1, 1, 0, 0, 0)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("lines_scanned", T.LongType()),
    T.StructField("lines_pending", T.LongType()),
    T.StructField("exported", T.BooleanType()),
    T.StructField("warehouse_rows", T.LongType()),
    T.StructField("report_rows", T.LongType()),
    T.StructField("payment_rows", T.LongType()),
    T.StructField("ledger_rows", T.LongType()),
])
SUMMARY_FIELDS = [f.name for f in SUMMARY_SCHEMA.fields]


def run_id_for(run_ts: dt.datetime) -> str:
    """Run id from the run time, e.g. '240101-00-00-00'."""
    return run_ts.strftime("%y%m%d-%H-%M-%S")


@dataclass(frozen=True)
class ExportLayout:
    """Where one export destination keeps feeds, ledger runs and per-run work folders."""

    root: str

    def feed(self, feed: str, store: str, run_id: str) -> str:
        return feed_path(f"{self.root}/feed", feed, store, run_id)

    def ledger_runs(self, store: str) -> str:
        return f"{self.root}/ledger/store={store}"

    def work(self, store: str, run_id: str) -> str:
        return f"{self.root}/work/store={store}/run_id={run_id}"


def run_counts(lines: DataFrame, profile: StoreProfile) -> dict:
    """Pending, feed and ledger row counts of a run's order lines, in one aggregation."""
    feed_ok = F.col("status").isin(*profile.feed_statuses)
    pay_ok = F.col("status").isin(*profile.payment_statuses)
    on_pick_list = feed_ok
    if profile.warehouse_drops_flat_shipping:
        on_pick_list = feed_ok & (F.col("warehouse_sku") != FLAT_SHIPPING_SKU)
    packs = feed_ok & F.col("is_first") & (F.col("user_role") != profile.wholesale_role)
    recorded = F.col("line_type").isin(*RECORDED_TYPES) & (F.col("order_id") != 0)
    if profile.ledger_scope == "exported":
        recorded = recorded & F.col("status").isin(*recorded_statuses(profile))
    row = lines.agg(
        F.count(F.lit(1)).alias("lines_pending"),
        F.count_if(on_pick_list).alias("lines_on_pick_list"),
        F.count_if(packs).alias("packaged_orders"),
        F.count_if(feed_ok).alias("report_rows"),
        F.count_if(pay_ok & (F.col("payment_flag") == "P")).alias("payment_rows"),
        F.count_if(recorded).alias("ledger_rows"),
    ).first()
    return {
        "lines_pending": row["lines_pending"],
        "warehouse_rows": row["lines_on_pick_list"] + len(profile.packaging_skus) * row["packaged_orders"],
        "report_rows": row["report_rows"],
        "payment_rows": row["payment_rows"],
        "ledger_rows": row["ledger_rows"],
    }


def _write_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def export_run(spark: SparkSession, shop: Shop, profile: StoreProfile, layout: ExportLayout,
               run_ts: dt.datetime = DEFAULT_RUN_TS, run_id: str | None = None,
               stop_before_commit: bool = False, sent: DataFrame | None = None, skus: DataFrame | None = None) -> dict:
    """Run one export for ``profile``; returns the run's counts.

    ``sent`` has the lines (order_item_id, order_id) that earlier runs of one
    continuous export carried.  What is pending then follows from the shop's
    own ledger and these lines, so a line added later to a sent order still
    goes out, but without a second payment or packaging.  ``skus`` may be a
    staged copy of ``lookups.skus``.

    ``stop_before_commit`` ends the run after its feeds and staged ledger rows
    are written, as a crash before the commit would.
    """
    run_id = run_id or run_id_for(run_ts)
    store = LedgerStore(spark, shop.ledger, layout.ledger_runs(profile.store))
    work = layout.work(profile.store, run_id)
    if store.committed(run_id):
        return _read_json(spark, f"{work}/summary")

    ledger = store.read()
    lines_path = f"{work}/lines"
    # Staged lines hold only as long as no other run has committed since, and a
    # run that stopped at its gate looks for new lines.
    basis = {"committed": store.committed_runs()}
    reusable = (fs.is_complete(spark, lines_path) and fs.is_complete(spark, f"{work}/basis")
                and _read_json(spark, f"{work}/basis") == basis
                and not (fs.is_complete(spark, f"{work}/summary") and not _read_json(spark, f"{work}/summary")["exported"]))
    if not reusable:
        # The staged SKU table makes each join on it a plain shuffle, whose hot products Spark can split.
        if skus is None:
            lookups.skus(shop.post_meta).write.mode("overwrite").parquet(f"{work}/skus")
            skus = spark.read.parquet(f"{work}/skus")
        found = open_lines(shop, ledger if sent is None else shop.ledger, skus)
        if sent is not None:
            found = found.join(sent, "order_item_id", "left_anti")
        found.write.mode("overwrite").parquet(f"{work}/open")
        with_attributes(spark.read.parquet(f"{work}/open"), shop, skus).write.mode("overwrite").parquet(f"{work}/pending")
        pending = spark.read.parquet(f"{work}/pending")
        built = order_lines(shop, profile, pending=pending, sent_before=sent is not None)
        if sent is not None:
            paid = sent.select("order_id").distinct().withColumn("_paid", F.lit(True))
            built = built.join(paid, "order_id", "left").withColumns({
                "is_first": F.col("is_first") & F.col("_paid").isNull(),
                "payment_flag": F.when(F.col("_paid"), "NP").otherwise(F.col("payment_flag"))}).drop("_paid")
        built.write.mode("overwrite").parquet(lines_path)
        _write_json(spark, f"{work}/basis", basis)
    lines = spark.read.parquet(lines_path)

    summary = {"lines_scanned": exportable_items(shop.order_items).count(), **run_counts(lines, profile)}
    summary["exported"] = summary["lines_pending"] >= profile.min_pending_lines
    if not summary["exported"]:
        summary.update(warehouse_rows=0, report_rows=0, payment_rows=0, ledger_rows=0)
        for name, build in feed_ops.FEEDS.items():  # an earlier attempt's feeds must not be sent
            if fs.exists(spark, layout.feed(name, profile.store, run_id)):
                write_feed(build(lines.where(F.lit(False)), profile), layout.feed(name, profile.store, run_id), expected_rows=0)
        _write_json(spark, f"{work}/summary", summary)
        return summary

    expected = {"warehouse": summary["warehouse_rows"], "report": summary["report_rows"],
                "payments": summary["payment_rows"]}
    for name, build in feed_ops.FEEDS.items():
        write_feed(build(lines, profile), layout.feed(name, profile.store, run_id), expected_rows=expected[name])

    rows = line_ledger_rows(lines, profile, run_ts)
    if profile.track_subscriptions:
        plan_lines = lines
        if profile.ledger_scope == "exported":
            plan_lines = lines.filter(F.col("status").isin(*recorded_statuses(profile)))
        touched = plan_lines.filter(F.col("line_type") == "subscription").select("order_id").distinct()
        state = lookups.subscription_state(ledger.join(touched, "order_id", "left_semi"))
        subs_path = f"{work}/subscriptions"
        subscription_rows(plan_lines, state, run_ts).write.mode("overwrite").parquet(subs_path)
        rows = rows.unionByName(spark.read.parquet(subs_path).drop("opened"))
    staged = f"{work}/ledger_rows"
    with_sequence(rows, store.max_seq_column()).select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(staged)
    _write_json(spark, f"{work}/summary", summary)
    if not stop_before_commit:
        store.commit(spark.read.parquet(staged), run_id)
    return summary


def summary_frame(spark: SparkSession, summaries: list[dict], store_column: bool = False) -> DataFrame:
    schema = SUMMARY_SCHEMA
    fields = SUMMARY_FIELDS
    if store_column:
        schema = T.StructType([T.StructField("store", T.StringType())] + SUMMARY_SCHEMA.fields)
        fields = ["store"] + SUMMARY_FIELDS
    return spark.createDataFrame([tuple(s[f] for f in fields) for s in summaries], schema)


def fresh_layout(spark: SparkSession, purpose: str) -> ExportLayout:
    """A new export destination under the shared work folder, so each call starts clean."""
    return ExportLayout(f"{shared_work_root(spark)}/orderloom/{purpose}/{uuid.uuid4().hex}")


def _run_once(spark, shop_dir, profile, purpose):
    shop = read_shop(spark, shop_dir)
    layout = fresh_layout(spark, purpose)
    summary = export_run(spark, shop, profile, layout)
    return shop, layout, summary


def export_run_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """One complete US export run; returns its counts."""
    _, _, summary = _run_once(spark, shop_dir, US, "export_run_us")
    return summary_frame(spark, [summary])


def export_run_ca(spark: SparkSession, shop_dir: str) -> DataFrame:
    """One complete CA export run; returns its counts."""
    _, _, summary = _run_once(spark, shop_dir, CA, "export_run_ca")
    return summary_frame(spark, [summary])


def appended_rows(spark: SparkSession, layout: ExportLayout, profile: StoreProfile, run_id: str) -> DataFrame:
    return LedgerStore(spark, None, layout.ledger_runs(profile.store)).run_rows(run_id)


def ledger_append_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Regular and shipping rows a committed US run appended to the ledger."""
    _, layout, _ = _run_once(spark, shop_dir, US, "ledger_append_us")
    rows = appended_rows(spark, layout, US, run_id_for(DEFAULT_RUN_TS))
    return rows.filter(F.col("order_type").isin(*RECORDED_TYPES)).select(
        "order_id", "invoice_no", "processed", "processed_date", "order_type",
        "order_qty", "processed_qty", "remaining_qty")


def ledger_append_exported_only_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Ledger rows of a US run that records only lines which reached a feed."""
    profile = US.with_options(ledger_scope="exported")
    _, layout, _ = _run_once(spark, shop_dir, profile, "ledger_append_exported_only_us")
    rows = appended_rows(spark, layout, profile, run_id_for(DEFAULT_RUN_TS))
    return rows.filter(F.col("order_type").isin(*RECORDED_TYPES)).select(
        "order_id", "invoice_no", "processed", "processed_date", "order_type")


def subscription_ledger_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Plan counters a committed US run wrote: one row per order touched, with ``opened``."""
    _, layout, summary = _run_once(spark, shop_dir, US, "subscription_ledger_us")
    path = f"{layout.work(US.store, run_id_for(DEFAULT_RUN_TS))}/subscriptions"
    if not summary["exported"] or not fs.is_complete(spark, path):
        return spark.createDataFrame([], "order_id long, invoice_no string, processed string, "
                                         "processed_date timestamp_ntz, order_qty int, processed_qty int, "
                                         "remaining_qty int, opened boolean")
    return spark.read.parquet(path).select("order_id", "invoice_no", "processed", "processed_date",
                                           "order_qty", "processed_qty", "remaining_qty", "opened")


def second_run_pending_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Lines still pending after one committed US run: what a second run would pick up."""
    shop, layout, _ = _run_once(spark, shop_dir, US, "second_run_pending_us")
    ledger = LedgerStore(spark, shop.ledger, layout.ledger_runs(US.store)).read()
    return open_lines(shop, ledger).select("order_item_id", "order_id", "line_type")


def export_rerun_after_stop(spark: SparkSession, shop_dir: str) -> DataFrame:
    """A US run stopped before its commit, then restarted with the same run_id.

    Both attempts read one staged snapshot.  The restart replaces the
    stopped attempt's feeds and commits the ledger once; the result lists the
    appended rows, counted per order and type.
    """
    layout = fresh_layout(spark, "export_rerun_after_stop")
    run_id = run_id_for(DEFAULT_RUN_TS)
    shop = stage_snapshot(spark, shop_dir, f"{layout.root}/snapshot", run_id)
    export_run(spark, shop, US, layout, DEFAULT_RUN_TS, run_id, stop_before_commit=True)
    shop = stage_snapshot(spark, shop_dir, f"{layout.root}/snapshot", run_id)
    export_run(spark, shop, US, layout, DEFAULT_RUN_TS, run_id)
    export_run(spark, shop, US, layout, DEFAULT_RUN_TS, run_id)
    rows = appended_rows(spark, layout, US, run_id).filter(F.col("order_type").isin(*RECORDED_TYPES))
    return (rows.groupBy("order_id", "order_type", "processed", "processed_date")
            .agg(F.count(F.lit(1)).alias("n")))


def stage_shop_snapshot(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Stage the seven tables for a run and report the rows each snapshot holds."""
    layout = fresh_layout(spark, "stage_shop_snapshot")
    shop = stage_snapshot(spark, shop_dir, f"{layout.root}/snapshot", run_id_for(DEFAULT_RUN_TS))
    return table_counts(shop)


def export_both_stores(spark: SparkSession, shop_dir: str | dict[str, str],
                       profiles: tuple[StoreProfile, ...] = (US, CA)) -> DataFrame:
    """Run every store's export in one application, keeping store in every key and path.

    ``shop_dir`` names each store's shop folder, as in ``{"US": ..., "CA": ...}``;
    a single folder serves all stores.  Each store reads its own snapshot of it
    and has its own ledger, feeds and work folders.
    """
    folders = shop_dir if isinstance(shop_dir, dict) else {p.store: shop_dir for p in profiles}
    layout = fresh_layout(spark, "export_both_stores")
    summaries = []
    for profile in profiles:
        snapshot = f"{layout.root}/snapshot/store={profile.store}"
        shop = stage_snapshot(spark, folders[profile.store], snapshot, run_id_for(DEFAULT_RUN_TS))
        summary = export_run(spark, shop, profile, layout)
        summaries.append({"store": profile.store, **summary})
    return summary_frame(spark, summaries, store_column=True)


def _gated_lines(spark: SparkSession, shop_dir: str, profile: StoreProfile) -> DataFrame:
    shop = read_shop(spark, shop_dir)
    found = materialize(open_lines(shop))
    if found.limit(profile.min_pending_lines).count() < profile.min_pending_lines:
        found = found.limit(0)
    return order_lines(shop, profile, pending=materialize(with_attributes(found, shop)))


def _feed(spark, shop_dir, profile, name) -> DataFrame:
    return feed_ops.ordered(feed_ops.FEEDS[name](_gated_lines(spark, shop_dir, profile), profile))


def warehouse_feed_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """US pick list: eligible lines plus packaging rows, 28 columns, in item order."""
    return _feed(spark, shop_dir, US, "warehouse")


def warehouse_feed_ca(spark: SparkSession, shop_dir: str) -> DataFrame:
    """CA pick list: eligible lines, shipping included, plus packaging rows, 29 columns."""
    return _feed(spark, shop_dir, CA, "warehouse")


def order_report_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """US order report, 31 columns."""
    return _feed(spark, shop_dir, US, "report")


def order_report_ca(spark: SparkSession, shop_dir: str) -> DataFrame:
    """CA order report with tax code, 32 columns."""
    return _feed(spark, shop_dir, CA, "report")


def payments_feed_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """US payments feed: one row per eligible order, 42 columns."""
    return _feed(spark, shop_dir, US, "payments")


def payments_feed_ca(spark: SparkSession, shop_dir: str) -> DataFrame:
    """CA payments feed: one row per eligible order, 42 columns."""
    return _feed(spark, shop_dir, CA, "payments")


def feed_file_report(spark: SparkSession, layout: ExportLayout, store: str, run_id: str) -> DataFrame:
    """Per written feed: files, header lines, data lines, and whether every line ends in CRLF."""
    parts = []
    for name in feed_ops.FEEDS:
        path = layout.feed(name, store, run_id)
        text = spark.read.option("lineSep", "\n").text(path).withColumn("file", F.input_file_name())
        first_line = F.col("value").startswith('"Date"') | F.col("value").startswith('"OrderID"')
        parts.append(text.agg(
            F.count_distinct("file").alias("files"),
            F.count_if(first_line).alias("header_lines"),
            F.count_if(~first_line).alias("data_lines"),
            F.coalesce(F.bool_and(F.col("value").endswith("\r")), F.lit(True)).alias("crlf"),
        ).select(F.lit(name).alias("feed"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_file_format(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write a US run's feeds and report their file format, read back from the files."""
    shop, layout, summary = _run_once(spark, shop_dir, US, "feed_file_format")
    if not summary["exported"]:
        return spark.createDataFrame([], "feed string, files long, header_lines long, data_lines long, crlf boolean")
    return feed_file_report(spark, layout, US.store, run_id_for(DEFAULT_RUN_TS))


def feed_reconciliation(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Run a US export, then count what it wrote -- each feed file read back, and the
    committed ledger rows -- against the counts the run reported."""
    _, layout, summary = _run_once(spark, shop_dir, US, "feed_reconciliation")
    run_id = run_id_for(DEFAULT_RUN_TS)
    checks = []
    for feed, key in (("warehouse", "warehouse_rows"), ("report", "report_rows"), ("payments", "payment_rows")):
        path = layout.feed(feed, US.store, run_id)
        written = read_feed(spark, path).count() if fs.exists(spark, path) else 0
        checks.append((feed, summary[key], written))
    committed = appended_rows(spark, layout, US, run_id).filter(F.col("order_type").isin(*RECORDED_TYPES)).count()
    checks.append(("ledger", summary["ledger_rows"], committed))
    rows = [(name, int(expected), int(written), int(expected) == int(written)) for name, expected, written in checks]
    return spark.createDataFrame(rows, "item string, expected long, written long, matches boolean")


def export_retry_after_other_run(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Run A stops before its commit, run B exports the same lines, then A is retried.

    Returns what each run finally sent and recorded per order.  The retry finds
    B's ledger rows, so it replaces its own feeds by what is still pending.
    """
    shop = read_shop(spark, shop_dir)
    layout = fresh_layout(spark, "export_retry_after_other_run")
    times = {"A": DEFAULT_RUN_TS, "B": DEFAULT_RUN_TS + dt.timedelta(hours=1)}
    export_run(spark, shop, US, layout, times["A"], stop_before_commit=True)
    summaries = {run: export_run(spark, shop, US, layout, times[run]) for run in ("B", "A")}
    out = None
    for run, summary in summaries.items():
        run_id = run_id_for(times[run])
        lines = spark.read.parquet(f"{layout.work(US.store, run_id)}/lines").filter(F.lit(summary["exported"]))
        sent = feed_ops.feed_lines(lines, US.feed_statuses).groupBy("order_id").agg(
            F.count(F.lit(1)).alias("report_rows"), F.count_if(F.col("payment_flag") == "P").alias("payment_rows"))
        if summary["exported"]:
            rows = appended_rows(spark, layout, US, run_id).filter(F.col("order_type").isin(*RECORDED_TYPES))
            recorded = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
        else:
            recorded = spark.createDataFrame([], "order_id long, ledger_rows long")
        found = sent.join(recorded, "order_id", "full").na.fill(0, ["report_rows", "payment_rows", "ledger_rows"])
        found = found.select(F.lit(run).alias("run"), "order_id", "report_rows", "payment_rows", "ledger_rows")
        out = found if out is None else out.unionByName(found)
    return out


# Columns of the joint order-line record that another field of the store's record holds.
JOINT_NAMES = {
    "post_date": "order_ts", "post_status": "status", "product_id": "product_id_text",
    "variation_id": "variation_id_text", "qty": "quantity", "line_subtotal": "sub_total", "line_tax": "item_tax",
    "order_shipping": "shipping_fee", "order_currency": "currency_code", "price": "retail_price",
    "customer_user": "customer_id", "billing_email": "email", "billing_phone": "telephone",
    "billing_first_name": "bill_first", "billing_last_name": "bill_last", "billing_company": "bill_company",
    "billing_address_1": "bill_addr1", "billing_address_2": "bill_addr2", "billing_city": "bill_city",
    "billing_state": "bill_state", "billing_postcode": "bill_zip", "billing_country": "bill_country",
    "shipping_first_name": "ship_first", "shipping_last_name": "ship_last", "shipping_company": "ship_company",
    "shipping_address_1": "ship_addr1", "shipping_address_2": "ship_addr2", "shipping_city": "ship_city",
    "shipping_state": "ship_state", "shipping_postcode": "ship_zip", "shipping_country": "ship_country",
    "wc_moneris_card_type": "card_type", "wc_moneris_account_four": "card_last4",
    "wc_moneris_card_expiry_date": "card_expiry",
}
JOINT_COLUMNS = """
    store order_item_id order_id invoice_no order_item_type line_type post_date post_status product_id variation_id
    sku model warehouse_sku description qty line_subtotal line_total line_tax unit_price order_total order_tax
    order_shipping order_currency price wholesale_price payment_method paid_date customer_user user_role
    billing_email billing_phone billing_first_name billing_last_name billing_company billing_address_1
    billing_address_2 billing_city billing_state billing_postcode billing_country shipping_first_name
    shipping_last_name shipping_company shipping_address_1 shipping_address_2 shipping_city shipping_state
    shipping_postcode shipping_country wc_moneris_card_type wc_moneris_account_four wc_moneris_card_expiry_date
    tax_code coupon_code affiliate_amount shipping_method shipping_code payment_flag""".split()


def order_lines_both_stores(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The enriched record of every pending line under each store's rules, with attribute names as the shop stores them.

    Both stores read the same pending lines of one shop and ledger, and what is
    known per order.  Both are staged, so that no task sorts all tables at once.
    """
    shop = read_shop(spark, shop_dir)
    pending = materialize(with_attributes(materialize(open_lines(shop)), shop))
    attributes = materialize(pending_order_attributes(shop, pending))
    contexts = {key: materialize(order_context(shop, pending, profile, attributes=attributes))
                for key, profile in {p.role_key: p for p in (US, CA)}.items()}
    is_shipping = F.col("order_item_type") == "shipping"
    records = [order_lines(shop, profile, pending=pending, context=contexts[profile.role_key]).withColumns({
        "sku": F.when(is_shipping, F.col("model")).otherwise(F.coalesce("sku", F.lit(""))),
        "line_total": F.when(is_shipping, F.coalesce("line_total", F.lit("0"))).otherwise(F.col("line_total")),
    }).select(*[F.col(JOINT_NAMES.get(name, name)).alias(name) for name in JOINT_COLUMNS]) for profile in (US, CA)]
    return records[0].unionByName(records[1])


def refund_feed_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Credit notes: refunds of orders that an export recorded, with the sum refunded so far.

    The rows are also written as a feed beside the other feeds.
    """
    shop = read_shop(spark, shop_dir)
    recorded = shop.ledger.filter(F.col("processed") == "1").select("order_id")
    refunds = (shop.posts.filter(F.col("post_type") == "shop_order_refund")
               .select(F.col("id").alias("refund_id"), F.col("post_parent").alias("order_id"), F.col("post_date").alias("refund_date"))
               .join(order_headers(shop.posts), "order_id", "left_semi").join(recorded, "order_id", "left_semi"))
    details = flatten_attributes(shop.post_meta, "post_id", {"_refund_amount": "amount", "_refund_reason": "reason"},
                                 owner_alias="refund_id")
    totals = flatten_attributes(shop.post_meta, "post_id", {"_order_total": "order_total"}, owner_alias="order_id")
    so_far = Window.partitionBy("order_id").orderBy("refund_date", "refund_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = materialize(
        refunds.join(details, "refund_id", "left").join(totals, "order_id", "left")
        .withColumn("amount", as_decimal("amount"))
        .select("refund_id", "order_id", F.concat(F.lit(US.invoice_prefix), F.col("order_id")).alias("invoice_no"),
                "refund_date", "amount", F.coalesce("reason", F.lit("")).alias("reason"),
                F.sum("amount").over(so_far).cast("decimal(28,2)").alias("refunded_to_date"),
                as_decimal("order_total").alias("order_total")))
    feed = rows.withColumns({"order_item_id": F.col("refund_id"), "row_seq": F.lit(0)})
    path = fresh_layout(spark, "refund_feed_us").feed("refunds", US.store, run_id_for(DEFAULT_RUN_TS))
    write_feed(feed, path, expected_rows=rows.count())
    return rows
