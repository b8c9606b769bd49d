"""Structured Streaming jobs over the ledger and transfer-request feeds.

The feeds are folders of Parquet files, read in file order; rows may arrive
days or months late by ``dot``, and exact copies may arrive in different
micro-batches. Every job:

* drops re-delivered copies with the state store (``dropDuplicates`` on
  the row's key, kept for the life of the stream, since a copy may come
  arbitrarily late), so a copy never counts twice; the state lives in
  RocksDB on the executors' disks unless the session picks a provider;
* keeps its progress in a checkpoint folder, so a restart after a stop
  resumes from the last committed micro-batch without losing or repeating
  rows;
* writes each micro-batch's results idempotently: file sinks are
  exactly-once, and ``foreachBatch`` sinks write one version folder per
  batch id (overwritten if that batch is replayed). A versioned table's
  current content is, per key, the row of the highest batch id.

Late rows change values after them in time (running balances, prior
means). Those jobs recompute, per micro-batch, only the affected accounts'
rows at or after the earliest new row of each account, offset by that
account's total before it.

The jobs run with ``availableNow`` by default (process everything present,
then stop), the usual way to schedule a stream as an incremental batch;
``continuous=True`` keeps them running.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schema as S
from ..functions.codes import dec, money, signed_amount
from ..functions.skew import running_totals_since
from ..operators.posting import guarded_decisions, ledger_legs, _apply_deltas, _transfer_deltas
from ..operators.reports import branch_report
from ..sources.bank import Bank, accounts, branches, ledger, normalize_codes
from ..sources.files import exists, is_folder

LEDGER_COLUMNS = [f.name for f in S.SCHEMAS[S.TXN].fields]
BATCH = "batch_id"
_LEGS, _REPLACES = "legs", "replaces"


# --- sources and versioned sinks -------------------------------------------


def table_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table's files as a stream, with the declared schema.

    ``path`` is either a folder of a table's files or a snapshot folder
    holding ``<table>.parquet``; new files dropped there are picked up.
    """
    r = spark.readStream.schema(S.SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    single = os.path.join(path, f"{table}.parquet")
    if not exists(spark, single):
        return r.parquet(path)
    if is_folder(spark, single):
        return r.parquet(single)
    return r.option("pathGlobFilter", f"{table}.parquet").parquet(path)


def clean_ledger_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ledger rows with normalized codes, each ``tno`` once across all batches."""
    rows = table_stream(spark, path, S.TXN, max_files_per_trigger)
    return normalize_codes(rows, S.TXN).dropDuplicates(["tno"])


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as version ``batch_id`` (replays overwrite)."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def read_versions(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df if upto is None else df.where(F.col(BATCH) <= upto)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest batch id; the versioned table's current content."""
    df = read_versions(spark, path)
    if df.select(BATCH).distinct().count() == 1:  # each key has one row
        return df.drop(BATCH)
    latest = df.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return df.join(latest, [*keys, BATCH], "left_semi").drop(BATCH)


def read_last_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the highest batch id (a table rewritten whole per batch)."""
    df = read_versions(spark, path)
    last = df.agg(F.max(BATCH)).scalar()
    return df.where(F.col(BATCH) == last).drop(BATCH)


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep stream state in RocksDB unless the session already chose a provider.

    The de-duplication state holds every key the stream has seen, which at
    ledger scale does not fit in executor memory (the default provider's
    home). RocksDB keeps it on the executors' disks, and changelog
    checkpointing uploads only each batch's changes to the checkpoint
    folder. A restarted stream keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        if spark.conf.get(CHANGELOG_KEY, None) is None:
            spark.conf.set(CHANGELOG_KEY, "true")


def _start(writer, checkpoint: str, continuous: bool) -> StreamingQuery:
    use_disk_state_store(SparkSession.active())
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime="30 seconds") if continuous else w.trigger(availableNow=True)
    q = w.start()
    if not continuous:
        q.awaitTermination()
    return q


def _ckpt(out: str, name: str) -> str:
    return os.path.join(out, "_checkpoints", name)


# --- ingest, counts, day totals, alerts ---------------------------------------


def stream_ledger_ingest(
    spark: SparkSession, src: str, out: str, continuous: bool = False, max_files: int | None = None
) -> DataFrame:
    """Append every new ledger row once to ``out/ledger``; return the ledger table."""
    rows = clean_ledger_stream(spark, src, max_files).select(*LEDGER_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", os.path.join(out, "ledger"))
        .outputMode("append")
    )
    _start(writer, _ckpt(out, "ingest"), continuous)
    return spark.read.schema(S.SCHEMAS[S.TXN]).parquet(os.path.join(out, "ledger"))


def stream_account_txn_counts(
    spark: SparkSession, src: str, out: str, continuous: bool = False, max_files: int | None = None
) -> DataFrame:
    """Keep each account's distinct-transaction count current."""
    counts = clean_ledger_stream(spark, src, max_files).groupBy("acid").agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    path = os.path.join(out, "counts")
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_version(df, path, bid)
    )
    _start(writer, _ckpt(out, "counts"), continuous)
    return read_latest(spark, path, ["acid"]).select("acid", "txn_count")


def stream_branch_daily_totals(
    spark: SparkSession, src: str, out: str, continuous: bool = False, max_files: int | None = None
) -> DataFrame:
    """Keep per-branch daily totals current; a late row updates its own day."""
    days = clean_ledger_stream(spark, src, max_files).groupBy(
        "brid", F.to_date("dot").alias("txn_date")
    ).agg(
        dec(F.sum("txn_amount"), 22).alias("daily_total"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    path = os.path.join(out, "days")
    writer = days.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_version(df, path, bid)
    )
    _start(writer, _ckpt(out, "days"), continuous)
    return read_latest(spark, path, ["brid", "txn_date"]).select(
        "brid", "txn_date", "daily_total", "txn_count"
    )


def stream_large_withdrawal_alerts(
    spark: SparkSession,
    bank: Bank,
    src: str,
    out: str,
    above=2000,
    continuous: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Emit one alert per large cash withdrawal, never twice for a copy."""
    rows = clean_ledger_stream(spark, src, max_files).where(
        (F.col("txn_type") == "CW") & (F.col("txn_amount") > money(above))
    )
    b = branches(bank).select("brid", "branch_name")
    a = accounts(bank).select("acid", "name")
    alerts = rows.join(b, "brid", "inner").join(a, "acid", "inner").select(
        "tno", "name", "txn_amount", "dot", "branch_name"
    )
    path = os.path.join(out, "alerts")
    writer = alerts.writeStream.format("parquet").option("path", path).outputMode("append")
    _start(writer, _ckpt(out, "alerts"), continuous)
    return spark.read.parquet(path)


# --- running values that late rows revise -------------------------------------


def _refresh_accounts(
    spark: SparkSession, batch: DataFrame, ledger_path: str, batch_id: int, values: dict[str, Column]
) -> DataFrame:
    """Rows of the batch's accounts at or after each account's earliest new row.

    Each value gets ``<name>`` (running total through the row's time, ties
    included) and ``<name>_tie`` (its tie group's total).
    """
    write_version(batch, ledger_path, batch_id)
    # Read back from the version folders, so the stream's plan (with its
    # de-duplication state) runs once per micro-batch.
    led = read_versions(spark, ledger_path, batch_id)
    if batch_id > 0:
        new = led.where(F.col(BATCH) == batch_id).select("acid").distinct()
        led = led.join(new, "acid", "left_semi").select(led.columns)
    start = F.min(F.when(F.col(BATCH) == batch_id, F.col("dot")))
    return running_totals_since(led, "acid", "dot", values, start).drop(BATCH)


def stream_running_balance(
    spark: SparkSession, src: str, out: str, continuous: bool = False, max_files: int | None = None
) -> DataFrame:
    """Keep every row's running net cash flow current, late rows included."""
    ledger_path = os.path.join(out, "ledger")
    path = os.path.join(out, "running")

    def refresh(batch: DataFrame, bid: int) -> None:
        rows = batch.select(*LEDGER_COLUMNS)
        run = _refresh_accounts(spark, rows, ledger_path, bid, {"running_balance": signed_amount()})
        write_version(
            run.select(
                "tno", "acid", "dot", "txn_type", "txn_amount", dec("running_balance", 22)
            ),
            path,
            bid,
        )

    writer = clean_ledger_stream(spark, src, max_files).writeStream.foreachBatch(refresh)
    _start(writer, _ckpt(out, "running"), continuous)
    return read_latest(spark, path, ["tno"]).select(
        "tno", "acid", "dot", "txn_type", "txn_amount", "running_balance"
    )


def stream_spike_flags(
    spark: SparkSession,
    src: str,
    out: str,
    factor=2,
    continuous: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Flag rows above ``factor`` times the account's mean over strictly earlier rows."""
    ledger_path = os.path.join(out, "ledger")
    path = os.path.join(out, "flags")
    amt = F.col("txn_amount")

    def refresh(batch: DataFrame, bid: int) -> None:
        rows = batch.select(*LEDGER_COLUMNS)
        run = _refresh_accounts(
            spark,
            rows,
            ledger_path,
            bid,
            {"_s": amt, "_n": F.when(amt.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")},
        )
        ps = F.col("_s") - F.col("_s_tie")
        pn = F.col("_n") - F.col("_n_tie")
        flagged = (pn > 0) & (amt * pn > money(factor) * ps)
        write_version(
            run.select(
                "tno",
                "acid",
                "dot",
                "txn_amount",
                F.when(pn > 0, ps.cast("double") / pn).alias("prior_mean"),
                F.when(flagged, F.lit(S.SPIKE_FLAG)).otherwise(F.lit(S.SPIKE_NORMAL)).alias(
                    "security_status"
                ),
            ),
            path,
            bid,
        )

    writer = clean_ledger_stream(spark, src, max_files).writeStream.foreachBatch(refresh)
    _start(writer, _ckpt(out, "flags"), continuous)
    return read_latest(spark, path, ["tno"]).select(
        "tno", "acid", "dot", "txn_amount", "prior_mean", "security_status"
    )


# --- report and posting ---------------------------------------------------------


def stream_branch_report(
    spark: SparkSession,
    bank: Bank,
    src: str,
    out: str,
    continuous: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the management branch report current as ledger rows stream in."""
    t, amt = F.col("txn_type"), F.col("txn_amount")
    per_branch = clean_ledger_stream(spark, src, max_files).groupBy("brid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amt).alias("volume"),
        F.sum(F.when(t == "CD", amt).otherwise(0)).alias("deposits"),
        F.sum(F.when(t == "CW", amt).otherwise(0)).alias("withdrawals"),
    )
    fig_path = os.path.join(out, "branch_figures")
    report_path = os.path.join(out, "report")

    def refresh(df: DataFrame, bid: int) -> None:
        write_version(df, fig_path, bid)
        figures = read_latest(spark, fig_path, ["brid"])
        write_version(branch_report(bank, ledger_figures=figures), report_path, bid)

    writer = per_branch.writeStream.outputMode("update").foreachBatch(refresh)
    _start(writer, _ckpt(out, "report"), continuous)
    return read_last_version(spark, report_path)


def stream_transfer_posting(
    spark: SparkSession,
    bank: Bank,
    src: str,
    out: str,
    posted_at="2026-01-01 00:00:00",
    continuous: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Post streamed transfer requests with the overdraft guard, in request order.

    Each micro-batch appends its new requests (each ``request_id`` once) to
    the request log. Decisions of requests below the batch's lowest new id
    cannot change, so only requests from that id on are settled again,
    starting from the balances the earlier accepted requests produce; their
    decisions are written as a new version of the outcome log, whose latest
    row per request is current. Their ledger legs are written too, and replace
    the legs that earlier batches numbered from there on. Final balances follow
    from the accepted requests.
    """
    reqs = normalize_codes(table_stream(spark, src, S.TRANSFER_REQUEST, max_files), S.TRANSFER_REQUEST)
    reqs = reqs.dropDuplicates(["request_id"])
    log_path = os.path.join(out, "requests")
    outcome_path = os.path.join(out, "outcomes")
    last = bank.txn.agg(F.max("tno")).first()[0] or 0

    def settle(batch: DataFrame, bid: int) -> None:
        write_version(batch, log_path, bid)
        lowest = batch.agg(F.min("request_id")).first()[0]
        if lowest is None:
            return
        log = read_versions(spark, log_path, bid).drop(BATCH)
        start, posted = bank, 0
        if exists(spark, outcome_path):
            before = read_latest(spark, outcome_path, ["request_id"]).where(
                (F.col("request_id") < lowest) & F.col("reason").isNull()
            )
            accepted = log.join(before.select("request_id"), "request_id", "left_semi")
            start, posted = bank.with_tables(account=_apply_deltas(bank, _transfer_deltas(accepted))), accepted.count()
        view = start.with_tables(transfer_request=log.where(F.col("request_id") >= lowest))
        decided = guarded_decisions(view).checkpoint()
        # Legs come before outcomes: a stop in between repeats the batch, which writes both again.
        legs = ledger_legs(decided.where(F.col("reason").isNull()), bank, posted_at, posted).withColumn(_REPLACES, F.lit(False))
        mark = spark.range(1).select(F.lit(last + 2 * posted + 1).alias("tno"), F.lit(True).alias(_REPLACES))
        write_version(legs.unionByName(mark, allowMissingColumns=True), os.path.join(out, _LEGS), bid)
        write_version(
            decided.select(
                "request_id",
                F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("refused")).alias("outcome"),
                "reason",
            ),
            outcome_path,
            bid,
        )

    writer = reqs.writeStream.foreachBatch(settle)
    _start(writer, _ckpt(out, "posting"), continuous)
    return posted_stream_balances(spark, bank, out)


def stream_posting_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The current decision on every streamed request."""
    return read_latest(spark, os.path.join(out, "outcomes"), ["request_id"])


def _stream_accepted(spark: SparkSession, out: str) -> DataFrame:
    log = read_versions(spark, os.path.join(out, "requests")).drop(BATCH)
    ok = stream_posting_outcomes(spark, out).where(F.col("reason").isNull()).select("request_id")
    return log.join(ok, "request_id", "left_semi")


def posted_stream_balances(spark: SparkSession, bank: Bank, out: str) -> DataFrame:
    """Every account's balance after the accepted streamed requests."""
    accepted = _stream_accepted(spark, out)
    return _apply_deltas(bank, _transfer_deltas(accepted)).select("acid", "cbalance", "ubalance")


def posted_stream_legs(spark: SparkSession, out: str) -> DataFrame:
    """The ledger legs of the accepted streamed requests, numbered after the ledger.

    Each version marks the number from which its legs replace those of earlier versions.
    """
    versions = read_versions(spark, os.path.join(out, _LEGS))
    # A row per micro-batch: the lowest number that any later one replaces.
    later = Window.orderBy(F.desc(BATCH)).rowsBetween(Window.unboundedPreceding, -1)
    ends = versions.where(_REPLACES).select(BATCH, F.min("tno").over(later).alias("_end"))
    current = versions.where(~F.col(_REPLACES)).join(F.broadcast(ends), BATCH).where("_end is null or tno < _end")
    return current.select(LEDGER_COLUMNS)


def posted_stream_ledger(spark: SparkSession, bank: Bank, out: str) -> DataFrame:
    """The ledger with the legs of the accepted streamed requests."""
    return ledger(bank).select(LEDGER_COLUMNS).unionByName(posted_stream_legs(spark, out))
