"""Streams fed file by file end where the batch jobs over the whole table are.

The ledger feed is the sf0.001 ledger split into four files in arrival
order, with twenty rows of the first file delivered again in the last; the
request feed is split so that later files hold lower request ids. Each
stream processes one file per micro-batch.
"""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerwise import schema as S
from ledgerwise.operators import fraud, posting, reports
from ledgerwise.sources.bank import load_bank
from ledgerwise.streaming import ledger as stream

from .compare import assert_same_rows


def _write_feed(folder: str, parts) -> None:
    os.makedirs(folder, exist_ok=True)
    now = time.time() - 1000
    for i, table in enumerate(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (now + i, now + i))


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    txn = pq.read_table(os.path.join(sf0001, "bank_txn.parquet"))
    n = txn.num_rows
    cut = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [txn.slice(cut[i], cut[i + 1] - cut[i]) for i in range(4)]
    parts[3] = pa.concat_tables([parts[3], parts[0].slice(0, 20)])
    _write_feed(os.path.join(root, "ledger"), parts)

    req = pq.read_table(os.path.join(sf0001, "transfer_request.parquet")).sort_by("request_id")
    m = req.num_rows
    rparts = [req.slice(2 * m // 3, m - 2 * m // 3), req.slice(m // 3, m // 3), req.slice(0, m // 3)]
    rparts[2] = pa.concat_tables([rparts[2], rparts[0].slice(0, 5)])
    _write_feed(os.path.join(root, "requests"), rparts)
    return root


@pytest.fixture(scope="module")
def bank(spark, sf0001):
    return load_bank(spark, sf0001)


def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_dedup_state_lives_in_rocksdb_changelogs(spark, feeds):
    out = out_dir()
    stream.stream_ledger_ingest(spark, os.path.join(feeds, "ledger"), out, max_files=1)
    assert spark.conf.get(stream.STATE_PROVIDER_KEY) == stream.ROCKSDB_PROVIDER
    state = os.path.join(out, "_checkpoints", "ingest", "state")
    found = [f for _, _, names in os.walk(state) for f in names if f.endswith(".changelog")]
    assert found, "no RocksDB changelog files in the stream's checkpoint"


def test_running_balance_revises_rows_after_a_late_one(spark, feeds, bank):
    got = stream.stream_running_balance(spark, os.path.join(feeds, "ledger"), out_dir(), max_files=1)
    assert_same_rows(got.collect(), reports.running_balance(bank).collect(), "running")


def test_running_balance_with_an_all_copies_file(spark, feeds, bank):
    src = os.path.join(out_dir(), "feed")
    files = sorted(os.listdir(os.path.join(feeds, "ledger")))
    tables = [pq.read_table(os.path.join(feeds, "ledger", f)) for f in files]
    # The last file re-delivers rows already seen, so its batch is empty after de-duplication.
    _write_feed(src, tables + [tables[0].slice(0, 10)])
    got = stream.stream_running_balance(spark, src, out_dir(), max_files=1)
    assert_same_rows(got.collect(), reports.running_balance(bank).collect(), "running, all copies")


def test_alerts_fire_once(spark, feeds, bank):
    got = stream.stream_large_withdrawal_alerts(
        spark, bank, os.path.join(feeds, "ledger"), out_dir(), max_files=1
    )
    assert_same_rows(got.collect(), fraud.large_withdrawals(bank).collect(), "alerts")


def test_branch_report_stays_current(spark, feeds, bank):
    got = stream.stream_branch_report(spark, bank, os.path.join(feeds, "ledger"), out_dir(), max_files=1)
    assert_same_rows(got.collect(), reports.branch_report(bank).collect(), "report")
