"""Language identification with n-gram filters that hold a bit per language.

The model is one bit-sliced Bloom filter: each slot is a mask with a bit per language, in as
many 64-bit words as the languages need, and the AND of an n-gram's slots is the set of all languages that contain it. A
text is decided by counting, per language, the n-grams whose mask has its bit, less those
that the filter's false positives would explain.

N-grams are runs of five bytes of UTF-8 text, with A-Z in lower case and ASCII characters
other than letters as spaces. The model is fitted on a bounded sample per language
(``SAMPLE_TEXTS``) and keeps at most ``MODEL_NGRAMS`` n-grams per language, so its size does
not depend on the corpus. Every text is predicted from the whole of itself.

Defined results: a text that is NULL or has no letter is ``und`` with score 0; a text with
letters but no known n-gram gets the language with most training texts, with score 0; ties
go to the language that sorts first; without training texts everything is ``und``; further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.text import LOWER, blocks, mixed

NGRAM = 5
SAMPLE_TEXTS = 1500
MODEL_NGRAMS = 60_000
SLOTS_PER_NGRAM = 8
HASHES = 3
WORD_BITS = 64
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_CLEAN = np.where(_LETTER, LOWER, 0x20).astype(np.uint64)


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block of texts, packed into integers, and the text of each."""
    size = max(len(data) - NGRAM + 1, 0)
    clean = _CLEAN[data]
    grams = np.zeros(size, np.uint64)
    for i in range(NGRAM):
        grams = (grams << np.uint64(8)) | clean[i : i + size]
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = doc[:size] == doc[NGRAM - 1 :] if size else np.zeros(0, bool)
    return grams[inside], doc[:size][inside]


@dataclass
class LanguageFilter:
    """The fitted filter: languages by bit, the slots (a row per word of their masks), and each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    default: int

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """Per n-gram, the bits of all languages that contain it, with a row per word of the masks."""
        out = None
        for place in _places(grams, self.slots.shape[1]):
            out = self.slots[:, place] if out is None else out & self.slots[:, place]
        return out

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language and score of each text of a block."""
        n = len(bounds) - 1
        grams, doc = _ngrams(data, bounds)
        total = np.bincount(doc, minlength=n)
        masks = self.masks(grams)
        hits = np.zeros((len(self.languages), n))
        for i, rate in enumerate(self.false_rate):
            found = np.bincount(doc[_has(masks, i)], minlength=n)
            hits[i] = np.maximum(found - rate * total, 0) / max(1 - rate, 1e-9)
        best = np.where(hits.max(axis=0) > 0, hits.argmax(axis=0), self.default)
        score = np.minimum(hits[best, np.arange(n)] / np.maximum(total, 1), 1.0)
        return [self.languages[b] for b in best], score


def _has(masks: np.ndarray, language: int) -> np.ndarray:
    """Which masks have the language's bit."""
    word, bit = divmod(language, WORD_BITS)
    return (masks[word] >> np.uint64(bit)) & np.uint64(1) == 1


def _places(grams: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    h = mixed(grams + np.uint64(1))
    for i in range(HASHES):
        yield ((h >> np.uint64(20 * i)) ^ (h >> np.uint64(64 - 11 * (i + 1)))) % np.uint64(slots)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageFilter | None:
    """Fit the filter on up to SAMPLE_TEXTS texts of each language; None if no text is labelled."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("draw")
    )
    texts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(texts)
    if not languages:
        return None
    # Draw about twice the sample where the texts are read, so that no more is shuffled.
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in texts.items() for x in (k, 2.0 * SAMPLE_TEXTS / n)]), F.col("lang"))
    near = rows.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)
    drawn = near.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
    drawn = drawn.where(F.col("n") <= SAMPLE_TEXTS)

    low = np.uint64((1 << 24) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for row, data, bounds in blocks(batch.column(1)):
                grams, doc = _ngrams(data, bounds)
                names, code = np.unique(langs[row : row + len(bounds) - 1].astype(str), return_inverse=True)
                # 40 bits of n-gram, then the text or language: equal pairs are equal integers.
                once = np.unique((grams << np.uint64(24)) | doc.astype(np.uint64))
                pairs, n = np.unique((once & ~low) | code.astype(np.uint64)[(once & low).astype(np.int64)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names[(pairs & low).astype(np.int64)].tolist(), pa.string()),
                        pa.array((pairs >> np.uint64(24)).view(np.int64)),
                        pa.array(n),
                    ],
                    ["lang", "gram", "n"],
                )

    counted = (
        drawn.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1")
    )
    frequent = counted.withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    model = frequent.where(F.col("r") <= MODEL_NGRAMS).select("lang", "gram").toPandas()
    slots = np.zeros((-(-len(languages) // WORD_BITS), max(1024, SLOTS_PER_NGRAM * len(model))), np.uint64)
    number = {x: i for i, x in enumerate(languages)}
    word, bit = np.divmod(model["lang"].map(number).to_numpy().astype(np.int64), WORD_BITS)
    bits = np.uint64(1) << bit.astype(np.uint64)
    for place in _places(model["gram"].to_numpy().astype(np.int64).view(np.uint64), slots.shape[1]):
        np.bitwise_or.at(slots, (word, place.astype(np.int64)), bits)
    share = np.array([np.mean(_has(slots, i)) for i in range(len(languages))])
    return LanguageFilter(languages, slots, share**HASHES, languages.index(max(languages, key=lambda x: texts[x])))


def predict(docs: DataFrame, model: LanguageFilter | None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's most likely language (``lang_pred``) and its share of the n-grams (``score``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                n = len(bounds) - 1
                names, score = ([UNKNOWN] * n, np.zeros(n)) if model is None else model.predict(data, bounds)
                letters = np.append(0, np.cumsum((data < 0x80) & _LETTER[data]))
                for d in np.flatnonzero(letters[bounds[1:]] == letters[bounds[:-1]]):
                    if not any(c.isalpha() for c in bytes(data[bounds[d] : bounds[d + 1]]).decode()):
                        names[d], score[d] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(names, pa.string()), pa.array(score)], [key, "lang_pred", "score"]
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")
