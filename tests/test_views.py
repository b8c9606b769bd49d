"""Published views: readable in other sessions, equal to the library's tables, replaced as a whole."""

from __future__ import annotations

import pytest

from ledgerwise import schema as S
from ledgerwise.operators.reports import branch_performance, branch_report
from ledgerwise.plans.views import  publish_bank_views
from ledgerwise.sources.snapshot import save_bank
from .fixtures import small_bank


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    yield "published"
    spark.sql("DROP DATABASE published CASCADE")


def test_publishing_again_replaces_the_views(spark, sf0001, database, tmp_path):
    publish_bank_views(spark, sf0001, str(tmp_path / "a"), database)
    small = small_bank(spark)
    save_bank(spark, small, str(tmp_path / "bank"))
    counts = publish_bank_views(spark, str(tmp_path / "bank"), str(tmp_path / "b"), database)
    assert {r["view_name"]: r["row_count"] for r in counts.collect()}["txn"] == small.txn.count()
    assert spark.newSession().sql(f"SELECT count(*) FROM {database}.branch_report").first()[0] == small.branch.select("branch_name").distinct().count()


def test_ledger_view_reads_only_the_columns_asked_for(spark, sf0001, database, tmp_path):
    publish_bank_views(spark, sf0001, str(tmp_path / "a"), database)
    plan = spark.sql(f"SELECT sum(txn_amount) FROM {database}.txn")._jdf.queryExecution().executedPlan().toString()
    assert "chq_no" not in plan and S.TXN in plan
