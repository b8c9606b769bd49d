"""Toxicity scores from the compression distance to toxic and to ordinary text.

Two zstandard dictionaries are trained on labelled texts. Both hold the phrases that ordinary
texts repeat. The toxic one ends with the words that toxic texts share and ordinary ones lack,
the other with filler of the same length, so that all else is found at equal distances. A window
of a text that compresses better with the toxic dictionary therefore holds something that toxic
texts say. The bytes saved in the two best windows and in the mean window are turned into a
probability by a logistic threshold, calibrated on the labelled texts.

Near copies of one toxic text share all its words. A word thus counts for a text only if it
stands there between neighbours that no other text of the sample has it between. How rare the words
may be is chosen from ``RARITIES``: the dictionaries are trained on one half of the sample, and the
other half, which they do not know, decides which of them are best and calibrates their threshold.

The model is fitted on up to ``SAMPLE_TEXTS`` texts per label, so its size and the driver's work do
not depend on the corpus. Every text is scored from the whole of itself.

Defined results: a NULL or wordless text gets the score of a text in which nothing toxic is found;
labels without a text, and texts without a label, are not learned from; with labels of one kind only
every score is that label, and 0 without any; repeated rows get equal scores; further columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_TEXTS = 3000
WINDOW_WORDS = 16
WINDOW_BYTES = 1024
#: Windows per ordinary text that the dictionaries are trained on.
TRAINED_WINDOWS = 12
ORDINARY_BYTES = 8192
TOXIC_BYTES = 2048
#: A toxic word is in at least one of so many toxic texts, and LIFT times as often there as in ordinary ones.
RARITIES = (8, 25, 50, 100)
LIFT = 5
LEAST_TEXTS = 3

_NOT_LETTER = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def windows(text: str | None) -> list[bytes]:
    """The text in lower case, in windows of WINDOW_WORDS words and WINDOW_BYTES bytes at most."""
    words = (text or "").lower().encode().split()
    whole = [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]
    return [w[i : i + WINDOW_BYTES] for w in whole for i in range(0, len(w), WINDOW_BYTES)]


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, and the weights of the figures that ``measure`` returns."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> list:
        import zstandard as z

        settings = z.ZstdCompressionParameters(
            strategy=z.STRATEGY_GREEDY, min_match=5, window_log=15, hash_log=15, chain_log=15, search_log=8,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        both = (z.ZstdCompressionDict(d, dict_type=z.DICT_TYPE_RAWCONTENT) for d in (self.ordinary, self.toxic))
        return [z.ZstdCompressor(dict_data=d, compression_params=settings) for d in both]


def measure(texts: list[str | None], compressors: list) -> np.ndarray:
    """Per text: 1, and the bytes that the toxic dictionary saves in the two best windows and in the mean one."""
    ordinary, toxic = (c.compress for c in compressors)
    out = np.zeros((len(texts), 4))
    out[:, 0] = 1
    for row, text in zip(out, texts):
        if saved := sorted((max(len(ordinary(w)) - len(toxic(w)), 0) for w in windows(text)), reverse=True):
            row[1:] = saved[0], saved[1] if len(saved) > 1 else 0, sum(saved) / len(saved)
    return out


def _sample(docs: DataFrame, labels: DataFrame, rows: dict[int, int]) -> DataFrame:
    """The texts of up to SAMPLE_TEXTS keys per label; every other one is ``known`` to the dictionaries."""
    share = F.when(F.col("label") == 1, 2.0 * SAMPLE_TEXTS / rows[1]).otherwise(2.0 * SAMPLE_TEXTS / rows[0])
    draw = F.xxhash64("key")
    near = labels.where(F.pmod(draw, F.lit(1_000_000)) < share * 1_000_000)
    drawn = near.withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy(draw, "key"))).where(F.col("n") <= SAMPLE_TEXTS)
    # The sample is bounded, so it can be sent to where the texts are.
    texts = docs.where("text is not null").join(F.broadcast(drawn), "key").groupBy("label", "n").agg(F.min("text").alias("text"))
    return texts.withColumn("known", F.col("n") % 2 == 1).checkpoint()


def _toxic_words(known: DataFrame) -> list[tuple[str, float]]:
    """The words that toxic texts share and ordinary ones lack, with their share of the toxic texts, rising."""
    word = F.filter(F.split(F.lower("text"), _NOT_LETTER), lambda w: w != "")
    listed = known.select(F.struct("label", "n").alias("id"), word.alias("w")).where("size(w) > 0")
    edge = F.array(F.lit(""))
    before, after = F.slice(F.concat(edge, "w"), 1, F.size("w")), F.concat(F.slice("w", 2, F.size("w")), edge)
    uses = listed.select("id", F.inline(F.arrays_zip(F.col("w").alias("word"), before.alias("before"), after.alias("after"))))
    own = uses.groupBy("word", "before", "after").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
    held = lambda label: F.count_distinct(F.when(F.col("id.label") == label, F.col("id")))
    counts = own.groupBy("word").agg(held(1).alias("toxic"), held(0).alias("ordinary"))
    n = {0: 0, 1: 0} | dict(known.groupBy("label").count().collect())
    telling = (F.col("toxic") >= max(LEAST_TEXTS, n[1] / max(RARITIES))) & (F.col("toxic") * (n[0] + 1) >= LIFT * n[1] * (F.col("ordinary") + 1))
    # Shorter words cannot be told from chance matches.
    found = counts.where(telling & (F.octet_length("word") > 2)).orderBy(F.desc("toxic"), "word").limit(TOXIC_BYTES // 4).collect()
    return [(r["word"], r["toxic"] / n[1]) for r in reversed(found)]


def _ordinary_phrases(known: DataFrame, toxic: set[str]) -> bytes:
    """What ordinary texts repeat, from windows spread evenly over each text, but for those with a toxic word."""
    import zstandard as z

    letters = re.compile(_NOT_LETTER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                own = windows(text)
                own = own[:: -(-len(own) // TRAINED_WINDOWS) or 1]
                own = [w for w in own if toxic.isdisjoint(letters.split(w.decode(errors="replace")))]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary())], ["w"])

    found = [r["w"] for r in known.where("label = 0").select("text").mapInArrow(run, "w binary").collect()]
    found = sorted(bytes(w) for w in found)
    try:
        return z.train_dictionary(ORDINARY_BYTES + 512, found).as_bytes()[-ORDINARY_BYTES:]
    except z.ZstdError:  # too few texts to train on: they are the dictionary themselves
        return b"".join(found)[-ORDINARY_BYTES:]


def _calibrated(figures: np.ndarray, truth: np.ndarray, importance: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression, by Newton's method with a slight pull to 0, and its mean loss."""
    weights = np.zeros(figures.shape[1])
    pull = 1e-2 * np.eye(len(weights))
    chance = lambda: 1 / (1 + np.exp(-np.clip(figures @ weights, -30, 30)))
    for _ in range(30):
        p = chance()
        slope = figures.T @ (importance * (truth - p)) - pull @ weights
        curve = (figures * (importance * p * (1 - p))[:, None]).T @ figures + pull
        weights = weights + np.clip(np.linalg.solve(curve, slope), -4, 4)
    return weights, float(-np.mean(importance * np.log(np.where(truth == 1, chance(), 1 - chance()))))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Train both dictionaries and calibrate the threshold on documents whose key is labelled 1 (toxic) or 0."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    texts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not texts[0] or not texts[1]:
        return ToxicityModel(b"", b"", np.array([30.0 if texts[1] else -30.0, 0, 0, 0]))
    sample = _sample(docs, labels, texts)
    known, unknown = sample.where("known"), sample.where("not known").select(F.col("label").alias("key"), "text")
    words = _toxic_words(known)
    phrases = _ordinary_phrases(known, {w for w, _ in words})
    best = None
    for rarity in RARITIES:
        own = (" " + " ".join(w for w, share in words if share * rarity >= 1) + " ").encode()[-TOXIC_BYTES:]
        if best and best[1].toxic == phrases + own:
            continue
        model = ToxicityModel(phrases + bytes(len(own)), phrases + own, np.zeros(4))
        measured = _measured(unknown, model).toPandas()
        truth, figures = measured["key"].to_numpy(), measured.iloc[:, 1:].to_numpy()
        importance = np.array([texts[0], texts[1]])[truth] / np.bincount(truth, minlength=2)[truth]
        weights, loss = _calibrated(figures, truth, importance / max(importance.mean(), 1e-9)) if len(truth) else (model.weights, 0.0)
        if best is None or loss < best[0]:
            best = loss, ToxicityModel(model.ordinary, model.toxic, weights)
    return best[1]


def _measured(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's ``key`` and the figures of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            figures = measure(batch.column(1).to_pylist(), compressors)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, figures.T.copy())], ["key", "one", "best", "second", "mean"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, one double, best double, second double, mean double")


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's probability of being toxic (``score``)."""
    measured = _measured(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), model)
    return measured.select(F.col("key").alias(key), _logistic(model.weights).alias("score"))


def _logistic(weights: np.ndarray) -> Column:
    total = sum((F.col(c) * float(w) for c, w in zip(("one", "best", "second", "mean"), weights)), F.lit(0.0))
    return 1 / (1 + F.exp(-F.least(F.greatest(total, F.lit(-30.0)), F.lit(30.0))))
