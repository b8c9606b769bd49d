"""Posting and stream jobs go on where an earlier run in the same folder stopped."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerwise import jobs

from .compare import assert_same_rows, rows_of


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")


@pytest.mark.parametrize("job", [jobs.post_transfers, jobs.post_transfers_guarded])
def test_posting_reads_a_finished_run(spark, sf0001, job):
    out = _folder()
    first = job(spark, sf0001, out)
    written = sorted(first.inputFiles())
    again = job(spark, sf0001, out)
    assert sorted(again.inputFiles()) == written
    assert_same_rows(rows_of(again.collect()), rows_of(first.collect()))


@pytest.mark.parametrize("job", [jobs.stream_ledger_ingest, jobs.stream_account_txn_counts, jobs.stream_transfer_posting])
def test_stream_does_not_read_its_feed_again(spark, sf0001, job):
    out = _folder()
    first = job(spark, sf0001, out)
    rows, written = first.count(), sorted(first.inputFiles())
    again = job(spark, sf0001, out)
    assert sorted(again.inputFiles()) == written
    assert again.count() == rows
