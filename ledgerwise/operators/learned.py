"""Learned scoring: a fraud classifier and behaviour segments.

Features are built with Spark expressions over the ledger and the account
and branch tables (no Python per row); the models are Spark ML estimators,
trained and applied on the executors.

Fraud features, per ledger row: amount size and sign, type, hour of day,
midnight and night-time stamps, whether the transaction happened away from
the account's home branch or at an unknown branch, how far the amount is
from the account's mean amount, cheque details missing or unexpected, the
account's age, balance and status. Labels are analysts' verdicts; only
reviews finished before the cut-off train the model, so later reviews can
judge it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import ts_literal
from ..functions.skew import PIECE, for_every_piece, frequent_keys
from ..sources.bank import Bank, accounts, branches, fraud_reviews, ledger, ledger_by_account

TRAIN_BEFORE = "2025-01-01 00:00:00"

FRAUD_FEATURES = [
    "log_amount",
    "negative_amount",
    "is_cw",
    "is_cd",
    "is_cod",
    "is_other_type",
    "hour_sin",
    "hour_cos",
    "night",
    "midnight",
    "away",
    "unknown_branch",
    "unknown_account",
    "log_amount_vs_mean",
    "cheque_missing",
    "cheque_unexpected",
    "log_account_age",
    "before_opening",
    "log_balance",
    "negative_balance",
    "closed_or_inactive",
    "weekend",
]

# Ledger columns that the features are made of, besides the row's number and account.
FEATURE_COLUMNS = ["dot", "brid", "txn_type", "chq_no", "txn_amount"]


def _log1p_abs(c) -> F.Column:
    return F.log1p(F.abs(c.cast("double")))


def account_profile(bank: Bank) -> DataFrame:
    """What the fraud features need per account: its master data, and the sum and number of its amounts."""
    amt = F.col("txn_amount")
    t = ledger_by_account(bank, frequent_keys(bank.txn, "acid"), "txn_amount")
    # Per piece first: that needs no shuffle.
    pieces = t.groupBy("acid", PIECE).agg(F.sum(amt).alias("_s"), F.count(amt).alias("_n"))
    totals = pieces.groupBy("acid").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    acc = accounts(bank).select(
        "acid", F.col("brid").alias("home"), "doo", "cbalance", "status", F.lit(True).alias("_known")
    )
    return acc.join(totals, "acid", "full").checkpoint()


def fraud_features(bank: Bank, profile: DataFrame | None = None) -> DataFrame:
    """One row per ledger row: ``tno`` and the model's numeric features."""
    profile = account_profile(bank) if profile is None else profile
    frequent = frequent_keys(bank.txn, "acid")
    t = ledger_by_account(bank, frequent, *FEATURE_COLUMNS)
    return _features(bank, t.join(for_every_piece(profile, "acid", frequent), ["acid", PIECE], "left"))


def reviewed_features(bank: Bank, profile: DataFrame) -> DataFrame:
    """The features of reviewed ledger rows only."""
    reviewed = bank.txn.join(fraud_reviews(bank).select("tno"), "tno", "left_semi")
    t = ledger(bank.with_tables(txn=reviewed)).select("tno", "acid", *FEATURE_COLUMNS)
    return _features(bank, t.join(profile, "acid", "left"))


def _features(bank: Bank, t: DataFrame) -> DataFrame:
    amt = F.col("txn_amount")
    b = branches(bank).select("brid", F.lit(True).alias("_branch_known"))
    t = t.join(b, "brid", "left")
    hour = F.hour("dot").cast("double")
    mean = F.col("_s").cast("double") / F.col("_n")
    typ = F.col("txn_type")
    age_days = F.datediff(F.to_date("dot"), F.to_date("doo")).cast("double")
    feats = {
        "log_amount": _log1p_abs(amt),
        "negative_amount": (amt <= 0).cast("double"),
        "is_cw": (typ == "CW").cast("double"),
        "is_cd": (typ == "CD").cast("double"),
        "is_cod": (typ == "COD").cast("double"),
        "is_other_type": (~typ.isin("CW", "CD", "COD")).cast("double"),
        "hour_sin": F.sin(hour * F.lit(2 * 3.141592653589793 / 24)),
        "hour_cos": F.cos(hour * F.lit(2 * 3.141592653589793 / 24)),
        "night": (hour < 6).cast("double"),
        "midnight": (F.col("dot") == F.to_date("dot").cast("timestamp_ntz")).cast("double"),
        "away": F.coalesce((F.col("brid") != F.col("home")).cast("double"), F.lit(0.0)),
        "unknown_branch": F.col("_branch_known").isNull().cast("double"),
        "unknown_account": F.col("_known").isNull().cast("double"),
        "log_amount_vs_mean": F.coalesce(
            F.log1p(F.abs(amt.cast("double"))) - F.log1p(F.abs(mean)), F.lit(0.0)
        ),
        "cheque_missing": ((typ == "COD") & F.col("chq_no").isNull()).cast("double"),
        "cheque_unexpected": ((typ != "COD") & F.col("chq_no").isNotNull()).cast("double"),
        "log_account_age": F.coalesce(F.log1p(F.greatest(age_days, F.lit(0.0))), F.lit(0.0)),
        "before_opening": F.coalesce((age_days < 0).cast("double"), F.lit(0.0)),
        "log_balance": F.coalesce(_log1p_abs(F.col("cbalance")), F.lit(0.0)),
        "negative_balance": F.coalesce((F.col("cbalance") < 0).cast("double"), F.lit(0.0)),
        "closed_or_inactive": F.coalesce(F.col("status").isin("C", "I").cast("double"), F.lit(0.0)),
        "weekend": (F.dayofweek("dot").isin(1, 7)).cast("double"),
    }
    return t.select("tno", *[c.alias(n) for n, c in feats.items()])


def labelled(bank: Bank, features: DataFrame) -> DataFrame:
    """Features of reviewed rows with a verdict: ``label`` and ``reviewed_at``."""
    r = (
        fraud_reviews(bank)
        .where(F.col("is_fraud").isNotNull())
        .select("tno", "reviewed_at", F.col("is_fraud").cast("double").alias("label"))
        .dropDuplicates(["tno"])
    )
    return features.join(r, "tno", "inner")


def fraud_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FRAUD_FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                maxIter=100,
                regParam=0.01,
                elasticNetParam=0.0,
            ),
        ]
    )


def train_fraud_model(
    bank: Bank, path: str, before=TRAIN_BEFORE, profile: DataFrame | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Fit on reviews finished before ``before`` and store the model at ``path``; return (model, labelled rows).

    The returned model is the stored one. A freshly fitted model carries its training summary, which
    holds the session; tasks cannot take that along once anything in the session was observed.
    """
    # Reviewed rows are a small share of the ledger; materialising them once
    # keeps the optimizer's iterations from recomputing the feature joins.
    profile = account_profile(bank) if profile is None else profile
    data = labelled(bank, reviewed_features(bank, profile)).checkpoint()
    train = data.where(F.col("reviewed_at") < ts_literal(before))
    fraud_pipeline().fit(train).save(path)
    return PipelineModel.load(path), data


def fraud_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``tno`` and the model's fraud probability."""
    return model.transform(features).select(
        "tno", vector_to_array("probability")[1].alias("fraud_score")
    )


def model_report(spark: SparkSession, model: PipelineModel, data: DataFrame, before=TRAIN_BEFORE) -> DataFrame:
    """Rows, positives and area under ROC, for the training and the held-out reviews."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    rows = []
    for part, cond in (
        ("train", F.col("reviewed_at") < ts_literal(before)),
        ("holdout", F.col("reviewed_at") >= ts_literal(before)),
    ):
        d = data.where(cond)
        stats = d.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
        auc = ev.evaluate(model.transform(d)) if stats["n"] and stats["pos"] and stats["pos"] < stats["n"] else None
        rows.append((part, int(stats["n"]), float(stats["pos"] or 0), auc))
    return spark.createDataFrame(
        rows, "part string, reviews long, frauds double, area_under_roc double"
    )


# --- behaviour segments -----------------------------------------------------

SEGMENT_FEATURES = [
    "log_balance",
    "negative_balance",
    "log_txn_count",
    "log_volume",
    "withdrawal_share",
    "cheque_share",
    "away_share",
    "night_share",
]


def account_behaviour(bank: Bank) -> DataFrame:
    """Per account: balance and transaction-pattern features (idle accounts included)."""
    a = accounts(bank).select("acid", "brid", "cbalance")
    t = ledger(bank).select("acid", "brid", "txn_type", "txn_amount", "dot")
    t = t.join(a.select("acid", F.col("brid").alias("home")), "acid", "inner")
    per = t.groupBy("acid").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.abs("txn_amount")).alias("volume"),
        F.avg((F.col("txn_type") == "CW").cast("double")).alias("withdrawal_share"),
        F.avg((F.col("txn_type") == "COD").cast("double")).alias("cheque_share"),
        F.avg((F.col("brid") != F.col("home")).cast("double")).alias("away_share"),
        F.avg((F.hour("dot") < 6).cast("double")).alias("night_share"),
    )
    j = a.join(per, "acid", "left")
    return j.select(
        "acid",
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce(_log1p_abs(F.col("cbalance")), F.lit(0.0)).alias("log_balance"),
        F.coalesce((F.col("cbalance") < 0).cast("double"), F.lit(0.0)).alias("negative_balance"),
        F.log1p(F.coalesce(F.col("txn_count"), F.lit(0)).cast("double")).alias("log_txn_count"),
        F.coalesce(F.log1p(F.col("volume").cast("double")), F.lit(0.0)).alias("log_volume"),
        *[
            F.coalesce(F.col(c), F.lit(0.0)).alias(c)
            for c in ("withdrawal_share", "cheque_share", "away_share", "night_share")
        ],
    )


def customer_segments_learned(bank: Bank, k: int = 6, seed: int = 7) -> DataFrame:
    """Accounts grouped into ``k`` behaviour segments by k-means on scaled features."""
    # One row per account, materialised once for the k-means iterations.
    feats = account_behaviour(bank).checkpoint()
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
        ]
    ).fit(feats)
    return model.transform(feats).select(
        "acid", F.col("segment").cast("int").alias("segment"), "txn_count", *SEGMENT_FEATURES
    )
