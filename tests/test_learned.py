"""The fraud model ranks held-out verdicts well; segments cover every account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerwise.operators import learned
from ledgerwise.sources.bank import load_bank

from .conftest import data_dir


def auc(pairs: list[tuple[float, bool]]) -> float:
    """Area under the ROC curve by ranks (ties share their mean rank)."""
    pairs = sorted(pairs)
    ranks = [0.0] * len(pairs)
    i = 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = [r for r, (_, y) in zip(ranks, pairs) if y]
    n_pos, n_neg = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_fraud_scores_rank_held_out_reviews(spark, tmp_path):
    bank = load_bank(spark, data_dir("sf0.1"))
    model, _ = learned.train_fraud_model(bank, str(tmp_path / "model"))
    scores = learned.fraud_scores(model, learned.fraud_features(bank))
    held = (
        bank.fraud_review.where(F.col("is_fraud").isNotNull())
        .where(F.col("reviewed_at") >= F.lit("2025-01-01").cast("timestamp_ntz"))
        .select("tno", "is_fraud")
    )
    pairs = [(r["fraud_score"], r["is_fraud"]) for r in scores.join(held, "tno").collect()]
    assert len(pairs) >= 1000
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert auc(pairs) >= 0.70
    assert scores.count() == bank.txn.select("tno").distinct().count()


def test_model_scores_in_a_session_that_observed_a_query(spark, sf0001, tmp_path):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    bank = load_bank(spark, sf0001)
    model, data = learned.train_fraud_model(bank, str(tmp_path / "model"))
    scores = learned.fraud_scores(model, data).collect()
    assert len(scores) == data.count() > 0


def test_training_uses_only_reviews_before_the_cut_off(spark, sf0001):
    bank = load_bank(spark, sf0001)
    data = learned.labelled(bank, learned.fraud_features(bank))
    train = data.where(F.col("reviewed_at") < F.lit(learned.TRAIN_BEFORE).cast("timestamp_ntz"))
    assert train.where(F.col("label").isNull()).count() == 0
    assert train.agg(F.max("reviewed_at")).first()[0] < dt.datetime(2025, 1, 1)


def test_features_shuffle_the_ledger_once(spark, sf0001):
    bank = load_bank(spark, sf0001)
    features = learned.fraud_features(bank, learned.account_profile(bank))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert len([x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "acid" in x and "REPARTITION" in x]) == 1
    assert "Exchange hashpartitioning(tno" not in plan
    assert features.count() == bank.txn.select("tno").distinct().count()


def test_segments_cover_every_account(spark, sf0001):
    bank = load_bank(spark, sf0001)
    seg = learned.customer_segments_learned(bank, k=4)
    rows = seg.collect()
    assert len(rows) == bank.account.count()
    assert {r["segment"] for r in rows} <= set(range(4))
    again = {r["acid"]: r["segment"] for r in learned.customer_segments_learned(bank, k=4).collect()}
    assert again == {r["acid"]: r["segment"] for r in rows}
