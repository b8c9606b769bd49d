"""Removing passages that already occur in an earlier document, with FM-indexes.

A word is removed if it lies in a window of ``WINDOW`` words that also starts in a document
with a smaller key. Windows are found in three steps:

1. Every window has an anchor, the five-word phrase in it with the smallest hash. Equal
   windows have equal anchors, so only phrases that occur in several documents matter.
2. The stretches of text around such phrases are dealt into shards by anchor. Each shard
   builds an FM-index of its distinct stretches (a wavelet matrix over their
   Burrows-Wheeler transform) and searches every window backwards, word by word. The rows
   that match all its words give the first document that holds the window.
3. Each document is cut where the index names an earlier document.

Anchors found in more than ``HOT`` documents would fill one shard with their surroundings.
Their windows are dealt one by one instead, by the window itself, so equal ones are merged
before they are sent.

Defined results: NULL, empty and wordless texts have no words and keep an empty text; texts
shorter than a window lose nothing; rows that share a key are never earlier than each other;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.sources.files import Scratch
from ledgerwise.sources.snapshot import work_dir
from ledgerwise.llm.text import Words, blocks, flat_ranges, words_of

WINDOW = 13
PHRASE = 5
HOT = 5000
SHARD_BYTES = 12 << 20


class FMIndex:
    """A text of word codes that is searched backwards. Code 0 separates stretches."""

    def __init__(self, codes: np.ndarray, depth: int):
        """``depth``: the words of a pattern, two or more; suffixes are sorted by at least that many."""
        rank, half = codes.astype(np.int64), 1
        while True:
            ahead = np.zeros(len(rank), np.int64)
            ahead[:-half] = rank[half:]
            pair = rank * (int(rank.max(initial=0)) + 1) + ahead
            if 2 * half >= depth:
                break
            rank, half = np.unique(pair, return_inverse=True)[1], 2 * half
        self.depth = depth
        self.suffixes = np.argsort(pair)
        # Rows whose first depth - 1 words are equal: where they open and close.
        begins = np.stack((rank[self.suffixes], rank[np.minimum(self.suffixes + depth - 1 - half, len(rank) - 1)]))
        opens = np.flatnonzero(np.append(True, (begins[:, 1:] != begins[:, :-1]).any(axis=0)))
        many = np.diff(np.append(opens, len(codes)))
        self.opens, self.closes = np.repeat(opens, many), np.repeat(opens + many, many)
        symbols = int(codes.max(initial=0)) + 1
        self.before = np.append(0, np.cumsum(np.bincount(codes, minlength=symbols)))
        last = codes[self.suffixes - 1]
        self.levels = []
        first = np.zeros(symbols, np.int64)
        names = np.arange(symbols)
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (last >> bit) & 1 == 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.append(0, np.cumsum(np.bitwise_count(packed)))[:-1].astype(np.int32)
            level = (bit, packed, counts, len(ones) - int(ones.sum()))
            self.levels.append(level)
            first = self._down(level, names, first)
            last = np.concatenate((last[~ones], last[ones]))
        self.first = first

    @staticmethod
    def _down(level: tuple, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions one level down the wavelet matrix, to where the symbol's bit leads."""
        bit, packed, counts, zeros = level
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = counts[word] + np.bitwise_count(packed[word] & mask)
        return np.where((symbol >> bit) & 1 == 1, zeros + ones, at - ones)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the patterns with ``symbol`` put in front."""
        for level in self.levels:
            low, high = self._down(level, symbol, low), self._down(level, symbol, high)
        shift = self.before[symbol] - self.first[symbol]
        return low + shift, high + shift

    def search(self, codes: np.ndarray, place: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with each window of the stretches at ``place``, end to end.

        A stretch's last window is searched word by word. Each one before it drops its last word
        from that interval and puts one word in front. The windows must occur in the index.
        """
        begin = np.cumsum(windows) - windows
        low, high = np.zeros((2, int(windows.sum())), np.int64)
        some = np.flatnonzero(windows)
        begin, at = begin[some], place[some] + windows[some] - 1
        slot = begin + windows[some] - 1
        last = codes[at + self.depth - 1]
        lo, hi = self.before[last], self.before[last + 1]
        for i in reversed(range(self.depth - 1)):
            lo, hi = self.extend(codes[at + i], lo, hi)
        while len(slot):
            low[slot], high[slot] = lo, hi
            more = slot > begin
            begin, slot, at = begin[more], slot[more] - 1, at[more] - 1
            lo, hi = self.extend(codes[at], self.opens[lo[more]], self.closes[hi[more] - 1])
        return low, high


def first_documents(stretches: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of each stretch, the smallest of ``docs`` among the stretches that hold it.

    Returns the values end to end, and where each stretch's begin.
    """
    parts = [words_of(data, bounds) for _, data, bounds in blocks(stretches)]
    hashes = np.concatenate([w.hashes for w in parts])
    n = np.concatenate([np.diff(w.first) for w in parts])
    begin = np.append(0, np.cumsum(n))
    names = np.unique(hashes, return_inverse=True)[1] + 1
    codes = np.zeros(len(names) + len(n), np.int64)
    place = begin[:-1] + np.arange(len(n))
    codes[flat_ranges(place, n)] = names
    owner = np.repeat(docs, n + 1)
    index = FMIndex(codes, WINDOW)
    windows = np.maximum(n - WINDOW + 1, 0)
    low, high = index.search(codes, place, windows)
    out = np.repeat(docs, windows)
    shared = np.flatnonzero(high - low > 1)
    if len(shared):
        lows, at = np.unique(low[shared], return_inverse=True)
        ends = np.zeros(len(lows), np.int64)
        ends[at] = high[shared]
        holders = np.append(owner[index.suffixes], np.iinfo(np.int64).max)
        least = np.minimum.reduceat(holders, np.stack((lows, ends), axis=1).ravel())[::2]
        out[shared] = least[at]
    return out, np.append(0, np.cumsum(windows))


def _anchored(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, the first window and the number of windows."""
    phrase, at = w.windows(PHRASE)
    start = w.starts(WINDOW)
    if not len(start):
        return np.zeros(0, np.uint64), start, start
    by_word = np.full(len(w.hashes), np.iinfo(np.uint64).max, np.uint64)
    by_word[at] = phrase
    span = WINDOW - PHRASE + 1
    place = start + np.lib.stride_tricks.sliding_window_view(by_word, span)[start].argmin(axis=1)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)))
    return by_word[place[new]], start[new], np.diff(np.append(new, len(start)))


def _anchors(docs: DataFrame) -> DataFrame:
    """The distinct anchors of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                w = words_of(data, bounds)
                anchor, start, _ = _anchored(w)
                doc = np.searchsorted(w.first, start, side="right") - 1
                order = np.lexsort((anchor, doc))
                anchor, doc = anchor[order], doc[order]
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))[: len(anchor)]
                keys = batch.column(0).slice(row, len(bounds) - 1).take(pa.array(doc[new]))
                yield pa.RecordBatch.from_arrays([keys, pa.array(anchor[new].view(np.int64))], ["doc", "anchor"])

    return docs.mapInArrow(run, "doc long, anchor long")


def _stretches(docs: DataFrame) -> DataFrame:
    """The stretches around each document's repeated anchors, given in ``anchors`` and ``hot``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                w = words_of(data, bounds)
                anchor, start, n = _anchored(w)
                doc = np.searchsorted(w.first, start, side="right") - 1
                chosen = []
                for column in (2, 3):
                    lists = batch.column(column).slice(row, len(bounds) - 1)
                    wanted = np.unique(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
                    chosen.append(np.isin(anchor.view(np.int64), wanted))
                some, hot = chosen
                single = flat_ranges(start[hot], n[hot])
                phrase, at = w.windows(WINDOW)
                shard = np.append(anchor[some], phrase[np.searchsorted(at, single)])
                doc = np.append(doc[some], np.repeat(doc[hot], n[hot]))
                start, n = np.append(start[some], single), np.append(n[some], np.ones(len(single), np.int64))
                text = [bytes(data[a:b]) for a, b in zip(w.start[start], w.end[start + n + WINDOW - 2])]
                keys = batch.column(0).slice(row, len(bounds) - 1).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(start - w.first[doc]), pa.array(shard.view(np.int64)), pa.array(text, pa.binary()).cast(pa.string())],
                    ["doc", "start", "anchor", "stretch"],
                )

    return docs.mapInArrow(run, "doc long, start long, anchor long, stretch string")


def _index_shards(stretches: DataFrame, text_bytes: int) -> DataFrame:
    """Per distinct stretch, the first document that holds each of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        shard = pa.Table.from_batches(held)
        first, begin = first_documents(shard["stretch"], shard["doc"].to_numpy())
        lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(first))
        yield pa.RecordBatch.from_arrays([shard["name"].combine_chunks(), lists], ["name", "first"])

    distinct = stretches.groupBy("name").agg(F.min("anchor").alias("anchor"), F.min("doc").alias("doc"), F.min("stretch").alias("stretch"))
    dealt = distinct.repartition(1 + text_bytes // SHARD_BYTES, "anchor").select("name", "doc", "stretch")
    return dealt.mapInArrow(run, "name long, first array<long>")


def _cut(docs: DataFrame) -> DataFrame:
    """Remove the words in windows that begin at ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                w = words_of(data, bounds)
                lists = batch.column(2).slice(row, len(bounds) - 1)
                n = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
                starts = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(w.first[:-1], n)
                gone = np.zeros(len(w.hashes) + 1, np.int64)
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + WINDOW, -1)
                stay = np.cumsum(gone)[:-1] == 0
                raw = data.tobytes()
                texts = []
                for a, b in zip(w.first[:-1], w.first[1:]):
                    kept = np.flatnonzero(stay[a:b]) + a
                    texts.append(b" ".join([raw[x:y] for x, y in zip(w.start[kept].tolist(), w.end[kept].tolist())]))
                words = np.diff(w.first)
                left = np.diff(np.append(0, np.cumsum(stay))[w.first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(words), pa.array(words - left), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc", "n_words", "n_removed", "kept"],
                )

    return docs.mapInArrow(run, "doc long, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by one space."""
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    anchors = _anchors(texts)
    counts = anchors.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > HOT).alias("hot"))
    repeated = anchors.join(counts, "anchor").groupBy("doc").agg(
        F.collect_list(F.when(~F.col("hot"), F.col("anchor"))).alias("anchors"), F.collect_list(F.when(F.col("hot"), F.col("anchor"))).alias("hot")
    )
    spark = docs.sparkSession
    with Scratch(spark, work_dir(spark, "passages")) as scratch:
        # Steps that shuffle much are stored one by one, so that their shuffles do not take up disk together.
        around = _stretches(texts.join(scratch.store(repeated), "doc"))
        stretches = scratch.store(around.withColumn("name", F.xxhash64("anchor", "stretch")))
        size = stretches.agg(F.sum(F.octet_length("stretch"))).first()[0] or 0
        first = scratch.store(_index_shards(stretches, size))
        found = stretches.select("name", "doc", "start").join(first, "name")
        windows = found.select("doc", "start", F.posexplode("first").alias("i", "first")).where("first < doc")
        starts = windows.groupBy("doc").agg(F.collect_set(F.col("start") + F.col("i")).alias("starts")).checkpoint()
    return _cut(texts.join(starts, "doc", "left")).withColumnRenamed("doc", key)
