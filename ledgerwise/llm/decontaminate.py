"""Finding benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is cut into windows of ten words. A document contains a window only if
it contains the window's rarest word, so that word alone is looked up (the necessary prefix
of an exact containment join). Where it occurs, its place in the window fixes where the
window would start; starts that do not leave room inside the text are dropped, and the
others are compared word by word.

Rarity is counted over all documents, for the benchmark's words only. The windows travel to
the tasks in blocks of bounded size: a benchmark of any size is joined block by block, and
the hits of all blocks are merged.

Defined results: NULL, empty and wordless texts have no hits; wordless items occur nowhere;
items shorter than ten words are one window; an item id that several rows share counts once,
and a NULL item id is left out of the list of ids though its words are hits; an empty
benchmark hits nothing; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.text import ALPHANUMERIC, Words, blocks, flat_ranges, words_of

WINDOW = 10
BLOCK_TEXT_BYTES = 32 << 20


class WindowIndex:
    """The windows of a block of items, found by their rarest word."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        parts, first_word, length, item, base = [], [], [], [], 0
        for row, data, bounds in blocks(pa.array(texts, pa.string())):
            w = words_of(data, bounds, ALPHANUMERIC, lower=True)
            n = np.diff(w.first)
            windows = np.where(n >= window, n - window + 1, np.minimum(n, 1))
            first_word.append(base + flat_ranges(w.first[:-1], windows))
            length.append(np.repeat(np.minimum(n, window), windows))
            item.append(np.repeat(np.arange(row, row + len(n)), windows))
            parts.append(w.hashes)
            base += len(w.hashes)
        join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
        self.ids = ids
        self.words = join(parts, np.uint64)
        self.first, self.length, self.item = (join(x, np.int64) for x in (first_word, length, item))
        self.vocabulary = np.unique(self.words)

    def order(self, counts: dict[int, int]) -> None:
        """Choose each window's rarest word by its count over the documents."""
        rarity = np.array([counts.get(int(w), 0) for w in self.vocabulary.view(np.int64)], np.int64)
        at = np.searchsorted(self.vocabulary, self.words)
        places = flat_ranges(self.first, self.length)
        owner = np.repeat(np.arange(len(self.first)), self.length)
        by = np.lexsort((places, at[places], rarity[at[places]], owner))
        rarest = places[by][np.append(True, np.diff(owner[by]) > 0)] if len(by) else places
        token = self.words[rarest]
        by = np.argsort(token, kind="stable")
        self.offset = (rarest - self.first)[by]
        self.first, self.length, self.item = self.first[by], self.length[by], self.item[by]
        self.tokens, self.posting = np.unique(token[by], return_index=True)
        self.posting = np.append(self.posting, len(by))

    def find(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur: the position of the first word, and the window."""
        none = np.zeros(0, np.int64)
        if not len(self.tokens) or not len(w.hashes):
            return none, none
        at = np.minimum(np.searchsorted(self.tokens, w.hashes), len(self.tokens) - 1)
        seen = np.flatnonzero(self.tokens[at] == w.hashes)
        if not len(seen):
            return none, none
        from_, n = self.posting[at[seen]], np.diff(self.posting)[at[seen]]
        window = flat_ranges(from_, n)
        place, doc = np.repeat(seen, n), w.doc()
        start = place - self.offset[window]
        fits = (start >= w.first[doc[place]]) & (start + self.length[window] <= w.first[doc[place] + 1])
        start, window = start[fits], window[fits]
        for i in range(int(self.length.max())):
            inside = i < self.length[window]
            same = w.hashes[np.where(inside, start + i, start)] == self.words[np.where(inside, self.first[window] + i, self.first[window])]
            start, window = start[same | ~inside], window[same | ~inside]
        return start, window


def _count_words(docs: DataFrame, text: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each of the given words occurs over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                hashes = words_of(data, bounds, ALPHANUMERIC, lower=True).hashes
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[seen].view(np.int64)), pa.array(total[seen])], ["word", "n"])

    if not len(vocabulary):
        return {}
    counts = docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}


def _indexes(docs: DataFrame, benchmark: DataFrame, text: str, item: str) -> Iterator[WindowIndex]:
    """The benchmark's windows, in blocks of about BLOCK_TEXT_BYTES of item text."""
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BLOCK_TEXT_BYTES
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        index = WindowIndex([r.id for r in rows], [r.text for r in rows])
        index.order(_count_words(docs, text, index.vocabulary))
        yield index


def _hits(docs: DataFrame, index: WindowIndex, text: str, key: str) -> DataFrame:
    """Per document, its number of words, the spans of words hit and the items found."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                w = words_of(data, bounds, ALPHANUMERIC, lower=True)
                n = np.diff(w.first)
                spans: list[list] = [[] for _ in n]
                items: list[list] = [[] for _ in n]
                start, window = index.find(w)
                if len(start):
                    edge = np.zeros(len(w.hashes) + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + index.length[window], -1)
                    hit = np.append(np.cumsum(edge)[:-1] > 0, False)
                    doc = w.doc()
                    for d in np.unique(doc[start]):
                        own = np.diff(np.concatenate(([0], hit[w.first[d] : w.first[d + 1]], [0])).astype(np.int8))
                        spans[d] = [{"start": a, "end": b} for a, b in zip(np.flatnonzero(own > 0), np.flatnonzero(own < 0))]
                    for d, i in np.unique(np.stack((doc[start], index.item[window])), axis=1).T:
                        items[d].append(index.ids[i])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(n)),
                        pa.array(n),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    [key, "n_words", "spans", "items"],
                )

    out = f"`{key}` {kind}, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    return docs.select(key, text).mapInArrow(run, out)


def contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside benchmark windows) and the sorted ``items`` found."""
    found = None
    for index in _indexes(docs, benchmark, text, item):
        hits = _hits(docs, index, text, key)
        found = hits if found is None else found.unionAll(hits).groupBy(key).agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items"),
        )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["to"]), F.lit(0))).alias("n"),
            F.greatest(a["to"], s["end"]).alias("to"),
        ),
        lambda a: a["n"],
    )
    known = F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull())))
    return found.select(key, "n_words", covered.alias("n_hit"), known.alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents without any benchmark window, with their columns unchanged.

    Documents are judged where they are read; none is shuffled.
    """

    def clean(index: WindowIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, bounds in blocks(batch.column(place)):
                    w = words_of(data, bounds, ALPHANUMERIC, lower=True)
                    keep = np.ones(len(bounds) - 1, bool)
                    keep[w.doc()[index.find(w)[0]]] = False
                    yield batch.slice(row, len(keep)).filter(pa.array(keep))

        return run

    place = docs.columns.index(text)
    kept = docs
    for index in _indexes(docs, benchmark, text, item):
        kept = kept.mapInArrow(clean(index), docs.schema)
    return kept
