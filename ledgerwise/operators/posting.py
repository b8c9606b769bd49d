"""Batch posting of transfers and balance adjustments.

A transfer debits the sender, credits the receiver and books a 'CW' and a
'CD' leg at the requesting branch. Requests are validated first (unknown
accounts, staff or branch, or a missing amount, drop the whole request);
status, sign and self-transfers are not checked, as in the original
procedure.

With the overdraft guard, each request must leave both accounts at zero or
above (NULL passes), checked after the debit and again after the credit,
applied one at a time in ``request_id`` order. A request's decision depends
only on earlier decisions, so the serial result is the unique fixed point of
"decide every request against the balances the currently accepted earlier
requests produce". ``settle_in_order`` iterates that rule with Spark. One
skew-safe running sum gives the balance behind every leg if all requests were
accepted. From then on a round only revises its work list: the legs on accounts
where the last round changed a decision, and behind that change. They get back
what earlier refused requests would have moved. The first wrong decision in
request order is always fixed by the next round, so the loop ends; a caller may
set a round limit that turns a pathological batch into an error. Each round's
refusals are stored to cut the lineage. Guarded
adjustments touch one account each, so they need no rounds: every account's
adjustments are decided in one ordered pass.
"""

from __future__ import annotations

import datetime as _dt
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.codes import dec, ts_literal
from ..functions.skew import running_totals
from ..sources.bank import Bank, accounts, adjustments, branches, transfer_requests
from ..sources.files import Scratch
from ..sources.snapshot import work_dir

MONEY = S.MONEY
# Chunk width of request or sequence ids for the per-account running sums.
ID_CHUNK = 1 << 16

REASONS = (
    "null_amount",
    "unknown_from_account",
    "unknown_to_account",
    "unknown_staff",
    "unknown_branch",
)


@dataclass(frozen=True)
class Posting:
    """Result of posting a batch: new balances, new ledger legs, and decisions."""

    account: DataFrame  # every account row with its new cbalance
    legs: DataFrame  # the ledger rows the batch adds
    rejected: DataFrame  # requests refused before posting, with reason
    outcomes: DataFrame  # request_id, outcome, reason for every request


class RoundLimitReached(RuntimeError):
    """The guarded posting did not settle within the round limit."""


# --- validation -----------------------------------------------------------


def _flag(keys: DataFrame, key: str, alias: str) -> DataFrame:
    return keys.select(F.col(key).alias(alias), F.lit(True).alias(f"_{alias}_ok")).distinct()


def validate_requests(bank: Bank) -> DataFrame:
    """Every distinct request with ``reason``, the first rule it fails (or NULL)."""
    r = transfer_requests(bank)
    acc = accounts(bank).select("acid")
    fr = r.join(_flag(acc, "acid", "from_acid"), "from_acid", "left")
    to = fr.join(_flag(acc, "acid", "to_acid"), "to_acid", "left")
    st = to.join(_flag(bank.staff.select("user_id"), "user_id", "user_id"), "user_id", "left")
    br = st.join(_flag(branches(bank).select("brid"), "brid", "brid"), "brid", "left")
    reason = (
        F.when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("_from_acid_ok").isNull(), F.lit("unknown_from_account"))
        .when(F.col("_to_acid_ok").isNull(), F.lit("unknown_to_account"))
        .when(F.col("_user_id_ok").isNull(), F.lit("unknown_staff"))
        .when(F.col("_brid_ok").isNull(), F.lit("unknown_branch"))
    )
    cols = [f.name for f in S.SCHEMAS[S.TRANSFER_REQUEST].fields]
    return br.select(*cols, reason.alias("reason"))


def rejected_transfers(bank: Bank) -> DataFrame:
    """Requests refused before posting, with the first reason each fails."""
    return (
        validate_requests(bank)
        .where(F.col("reason").isNotNull())
        .select("request_id", "from_acid", "to_acid", "amount", "reason")
    )


# --- ids ------------------------------------------------------------------


def assign_ids(df: DataFrame, order_col: str, out: str = "k", bucket: int = ID_CHUNK) -> DataFrame:
    """Number rows 1, 2, ... by ascending ``order_col`` (unique), without one task.

    Rows are ranked inside fixed ranges of the order key (at most ``bucket``
    rows per range, since keys are unique) and shifted by the counts of all
    earlier ranges, taken from the small per-range count table.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket)).cast("long")
    d = df.withColumn("_bucket", b)
    counts = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    ranked = d.withColumn("_rn", F.row_number().over(within))
    return (
        ranked.join(offsets, "_bucket", "inner")
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_off")
    )


def ledger_legs(accepted: DataFrame, bank: Bank, posted_at, posted: int = 0) -> DataFrame:
    """Two ledger rows per accepted request: a 'CW' debit, then a 'CD' credit.

    The k-th accepted request (by request_id) gets tno M+2k-1 and M+2k, where
    M is the ledger's largest tno, a scalar subquery over the stored ledger.
    ``posted`` requests with lower ids, left out of ``accepted``, are numbered already.
    """
    m = bank.txn.agg(F.coalesce(F.max("tno"), F.lit(0)).alias("m")).scalar()
    k = assign_ids(accepted, "request_id", "k")
    when = ts_literal(posted_at) if posted_at is not None else F.localtimestamp()

    def leg(acid: str, txn_type: str, offset: int) -> DataFrame:
        return k.select(
            (m + 2 * (F.col("k") + posted) - offset).cast("long").alias("tno"),
            when.cast(S.TS).alias("dot"),
            F.col(acid).alias("acid"),
            F.col("brid"),
            F.lit(txn_type).alias("txn_type"),
            F.lit(None).cast("long").alias("chq_no"),
            F.lit(None).cast(S.TS).alias("chq_date"),
            F.col("amount").cast(MONEY).alias("txn_amount"),
            F.col("user_id"),
        )

    return leg("from_acid", "CW", 1).unionByName(leg("to_acid", "CD", 0))


def _apply_deltas(bank: Bank, deltas: DataFrame) -> DataFrame:
    """Account rows with cbalance plus the summed ``delta`` per acid."""
    per = deltas.groupBy("acid").agg(F.sum("delta").alias("_d"))
    a = bank.account
    cols = [c if c != "cbalance" else "cbalance" for c in a.columns]
    out = a.join(per, "acid", "left").withColumn(
        "cbalance",
        (F.col("cbalance") + F.coalesce(F.col("_d"), F.lit(0))).cast(MONEY),
    )
    return out.select(*cols)


def _transfer_deltas(accepted: DataFrame) -> DataFrame:
    return accepted.select(F.col("from_acid").alias("acid"), (-F.col("amount")).alias("delta")).unionByName(
        accepted.select(F.col("to_acid").alias("acid"), F.col("amount").alias("delta"))
    )


def _outcomes(decided: DataFrame) -> DataFrame:
    return decided.select(
        "request_id",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("refused")).alias(
            "outcome"
        ),
        "reason",
    )


# --- unguarded ------------------------------------------------------------


def post_transfers(bank: Bank, posted_at="2026-01-01 00:00:00") -> Posting:
    """Post every valid request; no overdraft check, balances may go negative."""
    v = validate_requests(bank).checkpoint()
    accepted = v.where(F.col("reason").isNull())
    account = _apply_deltas(bank, _transfer_deltas(accepted))
    return Posting(
        account=account,
        legs=ledger_legs(accepted, bank, posted_at),
        rejected=v.where(F.col("reason").isNotNull()).select(
            "request_id", "from_acid", "to_acid", "amount", "reason"
        ),
        outcomes=_outcomes(v),
    )


def negative_balance_violations(bank: Bank, on_violation: str = "report") -> DataFrame:
    """Accounts an unguarded batch would change and leave below zero.

    ``on_violation='raise'`` fails the job on the first such row, as the
    overdraft guard would.
    """
    after = post_transfers(bank).account.select("acid", F.col("cbalance").alias("new_cbalance"))
    before = bank.account.select("acid", F.col("cbalance").alias("old_cbalance"))
    v = (
        before.join(after, "acid", "inner")
        .where(~F.col("old_cbalance").eqNullSafe(F.col("new_cbalance")))
        .where(F.col("new_cbalance") < 0)
        .select(
            "acid",
            "old_cbalance",
            "new_cbalance",
            F.lit(S.OVERDRAFT_SQLSTATE).alias("sqlstate"),
            F.lit(S.OVERDRAFT_MESSAGE).alias("message"),
        )
    )
    if on_violation == "raise":
        return v.withColumn(
            "message",
            F.when(
                F.col("acid").isNotNull(),
                F.raise_error(F.lit(f"SQLSTATE {S.OVERDRAFT_SQLSTATE}: {S.OVERDRAFT_MESSAGE}")),
            ).cast("string"),
        )
    if on_violation != "report":
        raise ValueError("on_violation is 'report' or 'raise'")
    return v


# --- guarded --------------------------------------------------------------


def _sums_before(rows: DataFrame, chunk: int) -> DataFrame:
    """``rows`` with the sums of ``delta`` and its NULLs over the account's earlier requests."""
    run = running_totals(
        rows,
        "acid",
        "request_id",
        {
            "_s": F.coalesce(F.col("delta"), F.lit(0)).cast(T.DecimalType(22, 2)),
            "_z": F.col("delta").isNull().cast("long"),
        },
        with_ties=True,
        chunk=F.floor(F.col("request_id") / F.lit(chunk)).cast("long"),
    )
    return run.select(
        *rows.columns, (F.col("_s") - F.col("_s_tie")).alias("sum_before"), (F.col("_z") - F.col("_z_tie")).alias("nulls_before")
    )


def settle_in_order(
    legs: DataFrame,
    start: DataFrame,
    max_rounds: int | None = None,
    chunk: int = ID_CHUNK,
    progress: Callable[[int], None] | None = None,
) -> DataFrame:
    """Accept or refuse requests exactly as serial, guarded application would.

    ``legs``: one row per leg with ``request_id``, ``acid``, ``delta`` (may
    be NULL) and ``extra``, the effect of earlier legs of the same request on
    the same account (a self-transfer's credit sees its own debit).
    ``start``: ``acid``, ``cbalance`` (may be NULL). A leg passes when
    ``start + accepted earlier deltas + extra + delta`` is NULL or >= 0; a
    request is accepted when all its legs pass. Returns ``request_id``,
    ``accepted``. Each round settles at least the first request that is still
    wrong, so the rounds end by themselves; ``max_rounds`` stops them earlier.
    ``progress`` is told the number of requests that each round decides.
    """
    spark = legs.sparkSession
    # Stored tables have a known size, so the small ones are broadcast instead of shuffling the legs.
    with Scratch(spark, work_dir(spark, "settle")) as scratch:
        return _settle(legs, start, max_rounds, chunk, progress, scratch.store).checkpoint()


def _settle(legs, start, max_rounds, chunk, progress, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    opening = start.select("acid", F.col("cbalance").alias("_start"))
    summed = _sums_before(legs.select("request_id", "acid", "delta", "extra").join(opening, "acid", "left"), chunk)
    # The balance behind each leg if all requests were accepted; NULL where no balance is known.
    after = F.col("_start") + F.col("sum_before") + F.col("extra") + F.col("delta")
    base = store(summed.select("request_id", "acid", "delta", after.alias("after"), F.col("nulls_before").alias("nulls")))
    fails = (F.col("nulls") == 0) & (F.col("after") < 0)
    requests = base.select("request_id").distinct()
    if progress:
        progress(requests.count())

    failed = store(base.where(fails).select("request_id", "acid").distinct())
    refused = failed.select("request_id").distinct()
    changed = refused
    for done in itertools.count(1):
        if changed.isEmpty():
            return requests.join(refused.withColumn("_refused", F.lit(True)), "request_id", "left").select(
                "request_id", F.col("_refused").isNull().alias("accepted")
            )
        if done == max_rounds:
            raise RoundLimitReached(f"guarded posting did not settle within {max_rounds} rounds")
        since = store(base.join(changed, "request_id", "left_semi").groupBy("acid").agg(F.min("request_id").alias("_since")))
        near = base.join(since, "acid")
        if progress:
            progress(near.where("request_id > _since").select("request_id").distinct().count())
        # What refused requests would have moved is taken out of the balances behind them.
        near = near.join(refused.withColumn("_refused", F.lit(True)), "request_id", "left").where("request_id > _since or _refused")
        moved = F.when(F.col("_refused"), F.col("delta")).otherwise(F.lit(0).cast(MONEY))
        revised = _sums_before(near.withColumn("delta", moved), chunk).where("request_id > _since").select(
            "request_id", "acid", (F.col("after") - F.col("sum_before")).alias("after"), (F.col("nulls") - F.col("nulls_before")).alias("nulls")
        )
        settled = failed.join(since, "acid", "left").where("_since is null or request_id <= _since")
        failed = store(settled.select("request_id", "acid").unionByName(revised.where(fails).select("request_id", "acid")).distinct())
        before, refused = refused, failed.select("request_id").distinct()
        changed = store(before.unionByName(refused).groupBy("request_id").count().where("count = 1").select("request_id"))


def guarded_decisions(bank: Bank, max_rounds: int | None = None) -> DataFrame:
    """Every distinct request with ``reason``: NULL when accepted under the guard."""
    # Validated once and materialised: the rounds and the final join reuse it.
    v = validate_requests(bank).checkpoint()
    valid = v.where(F.col("reason").isNull())
    zero = F.lit(0).cast(MONEY)
    legs = valid.select(
        "request_id",
        F.col("from_acid").alias("acid"),
        (-F.col("amount")).alias("delta"),
        zero.alias("extra"),
    ).unionByName(
        valid.select(
            "request_id",
            F.col("to_acid").alias("acid"),
            F.col("amount").alias("delta"),
            F.when(F.col("from_acid") == F.col("to_acid"), -F.col("amount")).otherwise(zero).alias(
                "extra"
            ),
        )
    )
    decided = settle_in_order(legs, bank.account, max_rounds)
    return v.join(decided, "request_id", "left").select(
        *[c for c in v.columns if c != "reason"],
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.col("accepted"), F.lit("insufficient_funds"))
        .alias("reason"),
    )


def post_transfers_guarded(
    bank: Bank, posted_at="2026-01-01 00:00:00", max_rounds: int | None = None
) -> Posting:
    """Post requests with the overdraft guard, as if applied one by one in order."""
    d = guarded_decisions(bank, max_rounds)
    accepted = d.where(F.col("reason").isNull())
    return Posting(
        account=_apply_deltas(bank, _transfer_deltas(accepted)),
        legs=ledger_legs(accepted, bank, posted_at),
        rejected=d.where(F.col("reason").isNotNull()).select(
            "request_id", "from_acid", "to_acid", "amount", "reason"
        ),
        outcomes=_outcomes(d),
    )


# --- adjustments ----------------------------------------------------------


def adjust_balances(bank: Bank) -> DataFrame:
    """Apply every adjustment of known accounts; any NULL delta gives NULL."""
    adj = adjustments(bank)
    per = adj.groupBy("acid").agg(
        F.sum("delta").alias("_d"),
        (F.count(F.lit(1)) - F.count("delta")).alias("_nulls"),
    )
    a = bank.account.select("acid", "cbalance").join(per, "acid", "left")
    new = F.when(F.col("_nulls") > 0, F.lit(None)).otherwise(
        F.col("cbalance") + F.coalesce(F.col("_d"), F.lit(0))
    )
    return a.select("acid", new.cast(MONEY).alias("cbalance"))


def _apply_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide adjustments that arrive ordered by account and sequence; only one balance is held."""
    account, balance = None, None
    for batch in batches:
        seqs, acids, deltas, starts = (c.to_pylist() for c in batch.columns)
        applied = []
        for acid, delta, start in zip(acids, deltas, starts):
            if acid != account:
                account, balance = acid, start
            after = None if balance is None or delta is None else balance + delta
            applied.append(after is None or after >= 0)
            if applied[-1]:
                balance = after
        yield pa.RecordBatch.from_arrays([pa.array(seqs, pa.int64()), pa.array(applied, pa.bool_())], ["seq", "applied"])


def guarded_adjustment_decisions(bank: Bank) -> DataFrame:
    """Every adjustment with ``reason``: NULL when applied under the guard.

    Each account's adjustments are applied in one ordered pass over a sorted stream.
    """
    adj = adjustments(bank)
    start = bank.account.select("acid", F.col("cbalance").alias("_start"), F.lit(True).alias("_known"))
    known = adj.join(start, "acid", "left")
    ordered = known.where("_known").repartition("acid").sortWithinPartitions("acid", "seq")
    decided = ordered.select(F.col("seq").cast("long"), "acid", "delta", "_start").mapInArrow(
        _apply_in_order, "seq long, applied boolean"
    )
    return known.join(decided, "seq", "left").select(
        "seq",
        "acid",
        "delta",
        F.when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(~F.col("applied"), F.lit("insufficient_funds"))
        .alias("reason"),
    )


def adjust_balances_guarded(bank: Bank) -> tuple[DataFrame, DataFrame]:
    """(new balances of every account, adjustments not applied with reason)."""
    d = guarded_adjustment_decisions(bank)
    applied = d.where(F.col("reason").isNull())
    per = applied.groupBy("acid").agg(
        F.sum("delta").alias("_d"),
        (F.count(F.lit(1)) - F.count("delta")).alias("_nulls"),
    )
    a = bank.account.select("acid", "cbalance").join(per, "acid", "left")
    new = F.when(F.col("_nulls") > 0, F.lit(None)).otherwise(
        F.col("cbalance") + F.coalesce(F.col("_d"), F.lit(0))
    )
    balances = a.select("acid", new.cast(MONEY).alias("cbalance"))
    rejected = d.where(F.col("reason").isNotNull())
    return balances, rejected
