"""Toxicity scores on held-out texts, and on odd and empty tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import toxicity

SCHEMA = "doc_id long, text string, label string, score string, key string"


@pytest.fixture(scope="module")
def made_up():
    """Invented words; "toxic" texts hold some that the others lack, now and then with a wrong label."""
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abcdefghijklmnopqrst") for _ in range(rnd.randint(2, 9)))
    plain, nasty = [word() for _ in range(400)], ["grumblewort", "snarkfiend", "blightling"]
    texts = []
    for i in range(600):
        words = rnd.choices(plain, k=rnd.randint(5, 200))
        if toxic := i % 5 == 0:
            for _ in range(1 + len(words) // 25):
                words.insert(rnd.randrange(len(words)), rnd.choice(nasty))
        texts.append((i, " ".join(words), int(toxic) if i % 40 else 1 - int(toxic), int(toxic)))
    return texts


def test_held_out_texts_are_told_apart(spark, made_up):
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t, _, _ in made_up], SCHEMA)
    labels = spark.createDataFrame([(i, y, "clash") for i, _, y, _ in made_up if i % 3], "doc_id long, toxic int, text string")
    model = toxicity.fit(docs, labels)
    score = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    held = [(score[i] >= 0.5, truth) for i, _, _, truth in made_up if i % 3 == 0]
    assert sum(p == t for p, t in held) >= 0.97 * len(held) and all(0 <= s <= 1 for s in score.values())

    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "x" * 300_000), (5, "a snarkfiend " * 30_000), (5, "a snarkfiend " * 30_000)], "doc_id long, text string")
    got = [(r["doc_id"], r["score"]) for r in toxicity.score(odd, model).orderBy("doc_id").collect()]
    assert got[0][1] == got[1][1] == got[2][1] < 0.5 and got[3][1] < 0.5 and got[4] == got[5] and got[4][1] > 0.5


def test_labels_of_one_kind_or_none(spark, made_up):
    docs = spark.createDataFrame([r[:2] for r in made_up[:20]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(9)] + [(10, None), (None, 1)], "doc_id long, toxic int")
    for given, want in ((labels, 1), (labels.where("toxic = 0"), 0)):
        assert {round(r["score"], 6) for r in toxicity.score(docs, toxicity.fit(docs, given)).collect()} == {want}
    few = spark.createDataFrame([(0, 1), (1, 0), (999, 0)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs, few)).count() == 20
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), few)).count() == 0


def test_accuracy_on_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    model = toxicity.fit(docs, labels.where(~held))
    found = toxicity.score(docs, model).join(labels.where(held), "doc_id").where("score >= 0.5").groupBy("toxic").count().collect()
    caught = {r["toxic"]: r["count"] for r in found}
    toxic, clean = (labels.where(held & (F.col("toxic") == y)).count() for y in (1, 0))
    assert caught[1] >= 0.55 * toxic and caught.get(0, 0) <= 0.02 * clean
