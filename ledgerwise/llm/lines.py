"""Removing lines that repeat an earlier line, exactly or nearly.

Lines are compared as sets of five-word shingles by the similarity join of ``similar``:
rare shingles first, with prefix, length and position filters and an exact check of the
Jaccard similarity. A line goes if a line before it in the corpus, by document key and line
number, is that similar to it, whether or not the earlier one stays.

Defined results: a line of fewer than five words matches only the same words, in any case;
blank lines are never removed; a NULL text stays NULL; a document without a key keeps all its
lines; repeated rows with one key lose the same lines; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.similar import repeats

_HAS_WORD = r"[^\x20\x09-\x0D]"


def later_matches(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document with such lines, the numbers (from 0) of the ``lines`` that repeat an earlier one."""
    lines = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "text"))
    worded = lines.where(F.col("text").rlike(_HAS_WORD)).select(F.struct("doc", "line").alias("key"), "text")
    return repeats(worded).groupBy(F.col("key.doc").alias("doc")).agg(F.collect_set("key.line").alias("lines"))


def remove_later_matches(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with their columns, later matches cut from the text, and ``removed_lines``, their number."""
    later = later_matches(docs, text, key)
    split = F.split(F.col(text), "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("lines"))
    kept = F.array_join(F.transform(F.array(split), lambda s: F.transform(stay, lambda i: s[i]))[0], "\n")
    joined = docs.join(later, docs[key] == later["doc"], "left")
    return joined.select(
        *[F.when(F.col("lines").isNull(), docs[c]).otherwise(kept).alias(c) if c == text else docs[c] for c in docs.columns],
        F.coalesce(F.size("lines"), F.lit(0)).alias("removed_lines"),
    )
