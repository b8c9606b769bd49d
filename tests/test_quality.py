"""Planted violations are each found once; clean rows pass; ingest counts add up."""

from __future__ import annotations

import tempfile

from ledgerwise import schema as S
from ledgerwise.operators import quality
from ledgerwise.plans import ingest
from ledgerwise.plans.checks import COUNTS, VIOLATIONS, write_violations
from ledgerwise.sources.bank import load_bank

from .fixtures import ACCOUNTS, BRANCHES, TXNS, account, small_bank


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_sample_has_no_violations(spark):
    assert quality.data_quality_violations(small_bank(spark)).count() == 0


def test_each_planted_violation_is_reported(spark):
    accounts = ACCOUNTS + [
        account(14, "Same key", "P4", "SA", 1, "I"),
        account(21, "No such branch", "PZZ", "SA", 1, "O"),
        account(22, None, "P1", "SA", 1, "O"),
        account(23, "No such status", "P1", "SA", 1, "x"),
        account(24, "N" * 41, "P1", "SA", 1, " o "),
    ]
    branches = BRANCHES + [("P9", "No region", "Nowhere", None)]
    txns = TXNS + [TXNS[0]]  # delivered twice
    bank = small_bank(spark, account=accounts, branch=branches, txn=txns)
    assert found(quality.check_primary_keys(bank)) == [
        ("bank_account", "duplicate_key", "acid", "14"),
        ("bank_txn", "duplicate_key", "tno", "1"),
    ]
    assert found(quality.check_foreign_keys(bank)) == [("bank_account", "orphan", "brid", "21")]
    assert found(quality.check_not_null(bank)) == [("bank_account", "not_null", "name", "22")]
    assert found(quality.check_domains(bank)) == [("bank_account", "domain", "status", "23")]
    assert found(quality.check_types(bank)) == [("bank_account", "width", "name", "24")]
    assert quality.data_quality_violations(bank).count() == 6


def five_checks(bank):
    checks = (quality.check_primary_keys, quality.check_foreign_keys, quality.check_not_null, quality.check_domains, quality.check_types)
    return sorted(str(tuple(r)) for check in checks for r in check(bank).collect())


def test_one_pass_finds_what_the_five_checks_find(spark, sf0001, tmp_path):
    stored = load_bank(spark, sf0001)
    none = spark.createDataFrame([(None, "No key", "M"), (None, "No key", "M"), (None, "Other", "q"), (1, "A", "M"), (1, "B", "t "), (1, "A", "M")], S.SCHEMAS[S.STAFF])
    bank = stored.with_tables(staff=stored.staff.unionByName(none))
    got = quality.data_quality_violations(bank)
    assert sorted(str(tuple(r)) for r in got.collect()) == five_checks(bank)
    p = got._jdf.queryExecution().executedPlan().toString()
    assert p.count("any_value(struct(tno") + p.count("any_value(named_struct(tno") <= 2  # one aggregate, before and after its shuffle

    path = write_violations(spark, sf0001, str(tmp_path / "checked"))
    written = spark.read.parquet(f"{path}/{VIOLATIONS}.parquet")
    assert sorted(str(tuple(r)) for r in written.collect()) == five_checks(stored)
    counts = {(r["table_name"], r["rule"]): r["n"] for r in spark.read.parquet(f"{path}/{COUNTS}.parquet").collect()}
    assert counts[S.TXN, "rows"] == stored.txn.distinct().count()
    by_rule = {(r["table_name"], r["rule"]): r["count"] for r in written.groupBy("table_name", "rule").count().collect()}
    assert {k: n for k, n in counts.items() if k[1] != "rows" and n} == by_rule
    assert load_bank(spark, path).txn.count() == stored.txn.count()  # the violations lie next to the bank's tables


def test_ingest_counts_add_up_and_rerun_is_stable(spark, sf001):
    bank = load_bank(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["table_name"]: tuple(r)[1:] for r in ingest.bank_snapshot_ingest(spark, bank, out).collect()}
    again = {r["table_name"]: tuple(r)[1:] for r in ingest.bank_snapshot_ingest(spark, bank, out).collect()}
    assert first == again
    raw = bank.txn.count()
    distinct = bank.txn.distinct().count()
    read, written, quarantined = first["bank_txn"]
    assert read == raw and written + quarantined == distinct
    for table, (read, written, quarantined) in first.items():
        assert read >= written + quarantined
    snap = load_bank(spark, f"{out}/snapshot")
    assert snap.txn.count() == first["bank_txn"][1]
    assert snap.account.count() == first["bank_account"][1]


def test_cleaned_snapshot_skips_the_ledger_deduplication(spark, sf0001):
    import contextlib
    import io

    from ledgerwise.operators import reports
    from ledgerwise.plans import posting as posting_plan

    bank = load_bank(spark, sf0001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest.bank_snapshot_ingest(spark, bank, out).collect()
    snap = load_bank(spark, f"{out}/snapshot")
    assert snap.ledger_unique and not bank.ledger_unique

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        reports.top_branches_by_volume(snap).explain(mode="formatted")
    assert "hashpartitioning(tno" not in buf.getvalue()

    assert not snap.with_tables(txn=snap.txn.unionByName(snap.txn)).ledger_unique

    # The same rows through the de-duplicating path give the same answers.
    plain = snap.with_tables(ledger_unique=False)
    for report in (reports.running_balance, reports.branch_report):
        assert sorted(map(tuple, report(snap).collect())) == sorted(map(tuple, report(plain).collect()))

    # A posting on a cleaned snapshot appends legs and keeps the ledger unique.
    # The snapshot holds only the master tables, so the requests come from the
    # delivered folder.
    posted = f"{out}/posted"
    with_requests = snap.with_tables(transfer_request=bank.transfer_request)
    posting_plan.run_posting(spark, with_requests, posted, guarded=False, source_path=f"{out}/snapshot")
    after = load_bank(spark, posted)
    assert after.ledger_unique
    assert after.txn.count() == snap.txn.count() + posting_plan.posted_legs(spark, posted).count()
