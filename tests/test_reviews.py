"""The open-review backlog on hand-built reviews with worked-out answers."""

from __future__ import annotations

import datetime as dt

from ledgerwise import schema as S
from ledgerwise.operators import fraud
from ledgerwise.sources.bank import load_bank


def test_review_backlog_bands_missing_transactions_and_nulls(spark, sf0001):
    bank = load_bank(spark, sf0001)
    txns = bank.txn.select("tno", "txn_amount").dropDuplicates(["tno"]).orderBy("tno").limit(4).collect()
    (t1, a1), (t2, a2), (t3, _), (t4, a4) = [(r["tno"], r["txn_amount"]) for r in txns]
    staff = bank.staff.orderBy("user_id").first()
    analyst, name = staff["user_id"], staff["user_name"]
    missing_tno = 10**15  # made up for the test: no ledger row has it
    reviews = spark.createDataFrame(
        [
            (t1, dt.datetime(2025, 12, 30, 9, 0), analyst, None, ""),
            (t4, dt.datetime(2025, 12, 25, 23, 0), analyst, None, ""),  # exactly 7 days
            (missing_tno, dt.datetime(2025, 10, 1), analyst, None, ""),  # 92 days
            (t2, None, None, None, ""),
            (t3, dt.datetime(2025, 12, 1), analyst, True, "closed"),
        ],
        S.SCHEMAS[S.FRAUD_REVIEW],
    )
    got = fraud.review_backlog(bank.with_tables(fraud_review=reviews), as_of="2026-01-01").collect()
    rows = {(r["analyst_id"], r["age_band"]): r for r in got}
    assert set(rows) == {(analyst, "0-7"), (analyst, "91+"), (None, None)}

    recent = rows[(analyst, "0-7")]
    assert (recent["analyst_name"], recent["open_reviews"], recent["max_age_days"]) == (name, 2, 7)
    assert recent["open_amount"] == a1 + a4
    assert recent["oldest_reviewed_at"] == dt.datetime(2025, 12, 25, 23, 0)

    old = rows[(analyst, "91+")]
    assert (old["open_reviews"], old["open_amount"], old["max_age_days"]) == (1, None, 92)

    unknown = rows[(None, None)]
    assert (unknown["analyst_name"], unknown["open_reviews"], unknown["open_amount"]) == (None, 1, a2)
