"""Ranked lexical search: the best-matching documents for each of a set of query texts.

The index is stratified by length. Documents with an equal length normaliser ``m`` form a
stratum, so within one a term's impact depends on its number of occurrences ``tf`` alone: a
term's postings are grouped by ``tf``, and each group's impact is computed once. The largest
``tf`` of each list gives a bound on any score in the stratum. A query visits strata from the
highest bound down, and stops where no document can reach its ``k`` best any more.

The score of a document is the sum, over the query's distinct terms, of
``w * ((10**9 * tf) div (1000 * tf + 20 * m))`` with the term's weight
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and the document's normaliser
``m = 50 + (50 * n * N) div L``. N counts the documents with a term, L all their terms, n the
document's terms and df the documents that hold the term.

Documents are dealt out by normaliser, so every task holds few strata, and it returns at most
``k`` rows per query. Queries are taken in blocks of about ``BLOCK_TERMS`` terms; each block is one
pass over the documents.

Defined results: a term is a run of digits, ASCII letters and non-ASCII characters, with A-Z
in lower case; a NULL text has none. Rows with the same query id are one query with all their
terms; queries without an id or a term have no result. A document without a key counts for the
statistics but is not ranked; repeated rows are ranked one by one. Equal scores are ordered by key.
Further columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.text import ALPHANUMERIC, blocks, flat_ranges, words_of
from ledgerwise.sources.files import Scratch
from ledgerwise.sources.snapshot import work_dir

TOP = 50
BLOCK_TERMS = 1_000_000
#: Terms whose scores are added up at once: their sum stays below 2 ** 53, so doubles hold it exactly.
EXACT_TERMS = 100_000


def impacts(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term that occurs tf times adds to a document of normaliser m, per unit of its weight."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


class StratifiedIndex:
    """An index over some documents: ``m`` per document, and a posting (doc, term, tf) per row of the others."""

    def __init__(self, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, terms: int):
        self.docs = len(m)
        strata, stratum = np.unique(m, return_inverse=True)
        self.size = np.bincount(stratum)
        order = np.lexsort((tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order]
        own = stratum[self.doc]
        new_list = np.append(True, (term[1:] != term[:-1]) | (own[1:] != own[:-1]))[: len(term)]
        new_tf = new_list | np.append(True, tf[1:] != tf[:-1])[: len(term)]
        group = np.flatnonzero(new_tf)
        impact = impacts(tf[group], strata[own[group]])
        self.impact = np.repeat(impact, np.diff(np.append(group, len(term))))
        # A list is one term's postings in one stratum. It ends with its largest tf.
        self.start = np.flatnonzero(new_list)
        self.length = np.diff(np.append(self.start, len(term)))
        self.stratum = own[self.start]
        self.best = self.impact[self.start + self.length - 1]
        self.first = np.searchsorted(term[self.start], np.arange(terms + 1))

    def _sum(self, lists: np.ndarray, weight: np.ndarray, postings: bool) -> np.ndarray:
        """The lists' weighted impacts, added up by document, or their best ones by stratum."""
        if not postings:
            return np.bincount(self.stratum[lists], weight * self.best[lists], len(self.size)).astype(np.int64)
        at = flat_ranges(self.start[lists], self.length[lists])
        return np.bincount(self.doc[at], np.repeat(weight, self.length[lists]) * self.impact[at], self.docs).astype(np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that score at least ``least`` and are among the k best, ties included, and their scores."""
        parts, bound = [], np.zeros(len(self.size), np.int64)
        for at in range(0, len(terms), EXACT_TERMS):
            t, w = terms[at : at + EXACT_TERMS], weights[at : at + EXACT_TERMS]
            lists = self.first[t + 1] - self.first[t]
            parts.append((flat_ranges(self.first[t], lists), np.repeat(w, lists)))
            bound += self._sum(*parts[-1], postings=False)
        order = np.argsort(-bound, kind="stable")
        # The documents in the strata up to each one, so that the first visit can fill the k places.
        reach = np.cumsum(self.size[order])
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, stop = 0, int(np.searchsorted(reach, k)) + 1
        while done < len(order) and bound[order[done]] >= max(least, 1):
            visited = np.zeros(len(order), bool)
            visited[order[done:stop]] = True
            total = np.zeros(self.docs, np.int64)
            for lists, weight in parts:
                here = visited[self.stratum[lists]]
                total += self._sum(lists[here], weight[here], postings=True)
            hit = np.flatnonzero(total >= max(least, 1))
            found, scores = np.append(found, hit), np.append(scores, total[hit])
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
                found, scores = found[scores >= least], scores[scores >= least]
            done, stop = stop, 2 * stop
        return found, scores


def _query_terms(queries: DataFrame) -> DataFrame:
    """Each query's distinct terms, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                w = words_of(data, bounds, ALPHANUMERIC, lower=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + w.doc())), pa.array(w.hashes.view(np.int64))], ["query", "term"]
                )

    kind = queries.schema["query"].dataType.simpleString()
    return queries.mapInArrow(run, f"query {kind}, term long").distinct()


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document's number of terms ``n``, the ``terms`` it holds (as positions in ``terms``) and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                w = words_of(data, bounds, ALPHANUMERIC, lower=True)
                at = np.minimum(np.searchsorted(terms, w.hashes), len(terms) - 1)
                hit = terms[at] == w.hashes
                held, tf = np.unique(w.doc()[hit] * len(terms) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(held, np.arange(len(bounds)) * len(terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (held % len(terms), tf)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(bounds) - 1), pa.array(np.diff(w.first)), *lists], ["key", "n", "terms", "tf"]
                )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n long, terms array<int>, tf array<int>")


def _holders(postings: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(terms, np.int64)
        for batch in batches:
            df += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(df[held])], ["term", "df"])

    found = postings.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(terms, np.int64)
    df[found["term"]] = found["df"]
    return df


def _block(docs: DataFrame, wanted: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """The best documents of each task for a block of queries, given as (query, term) rows."""
    pairs = wanted.orderBy("query").toPandas()
    terms, term = np.unique(pairs["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    names = pairs["query"].drop_duplicates()
    first = np.append(names.index.to_numpy(), len(pairs))
    kind, query_kind = (x.simpleString() for x in (docs.schema["key"].dataType, wanted.schema["query"].dataType))
    names = names.tolist()

    postings = scratch.store(_postings(docs, terms))
    n, length = postings.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n:
        return docs.sparkSession.createDataFrame([], f"query {query_kind}, key {kind}, score long")
    df = _holders(postings, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple]] = [[] for _ in names]
        for batch in batches:
            keys, lists = batch.column(0), batch.column(2)
            doc = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            own, tf = (c.flatten().to_numpy().astype(np.int64) for c in (lists, batch.column(3)))
            index = StratifiedIndex(batch.column(1).to_numpy(), doc, own, tf, len(terms))
            for q, best in enumerate(held):
                wanted = term[first[q] : first[q + 1]]
                found, scores = index.search(wanted, weights[wanted], k, -best[k - 1][0] if len(best) == k else 1)
                if len(found):
                    held[q] = sorted(best + list(zip((-scores).tolist(), keys.take(pa.array(found)).to_pylist())))[:k]
        rows = [(q, key, -score) for q, best in zip(names, held) for score, key in best]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["query", "key", "score"])

    types = [_arrow_type(wanted, "query"), _arrow_type(docs, "key"), pa.int64()]
    m = F.expr(f"50 + (50 * n * {n}L) div {length}L")
    ranked = postings.where("key is not null and size(terms) > 0").select("key", m.alias("m"), "terms", "tf")
    # The key splits a stratum that holds many documents.
    dealt = ranked.repartitionByRange("m", "key").sortWithinPartitions("m")
    return dealt.mapInArrow(run, f"query {query_kind}, key {kind}, score long")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def search(
    docs: DataFrame, queries: DataFrame, k: int = TOP, text: str = "text", key: str = "doc_id", query: str = "item_id"
) -> DataFrame:
    """The k best documents of each query with a ``score`` above 0, with their ``rank`` from 1."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    wanted = _query_terms(queries.where(F.col(query).isNotNull()).select(F.col(query).alias("query"), F.col(text).alias("text"))).checkpoint()
    parts = -(-wanted.count() // BLOCK_TERMS)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    with Scratch(spark, work_dir(spark, "search")) as scratch:
        found = spark.createDataFrame([], f"query {wanted.schema['query'].dataType.simpleString()}, key {docs.schema['key'].dataType.simpleString()}, score long")
        for part in range(parts):
            mine = wanted.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part)
            if not mine.isEmpty():
                found = found.unionAll(_block(docs, mine, k, scratch))
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return ranked.select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score").checkpoint()
