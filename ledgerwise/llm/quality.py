"""Rule-based quality filtering with a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one
failure bit per rule, so a policy (a named set of rules) is a bit test, and comparing
policies or measuring what a rule contributes never reads the texts again. Everything is
a built-in column expression; a document is measured where it is read, without a shuffle.

Defined results: a NULL or blank text has no words and fails ``too_few_words``; an empty
table gives an empty ledger; repeated rows are measured each for itself; further columns
of the input, whatever their names, are left out of the ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
)

#: Rule name to the condition, over the measurements, under which a document fails.
#: A rule's place is its bit, so new rules go at the end.
RULES: dict[str, Callable[..., Column]] = {
    "too_few_words": lambda n_words, **_: n_words < 50,
    "repeated_phrases": lambda n_repeat_words, n_words, **_: 100 * n_repeat_words > 50 * n_words,
    "repeated_lines": lambda n_dup_lines, n_lines, **_: 100 * n_dup_lines > 30 * n_lines,
    "symbols": lambda n_symbols, n_words, **_: 10 * n_symbols > n_words,
    "word_length": lambda word_chars, n_words, **_: (word_chars < 2 * n_words) | (word_chars > 15 * n_words),
    "shouting": lambda n_capitals, word_chars, **_: 2 * n_capitals > word_chars,
}

#: The rules every policy applies before its own.
BASE = ("too_few_words", "repeated_phrases")

#: Versioned policies. A published version is never changed; a new one is added.
POLICIES: dict[str, tuple[str, ...]] = {
    "2025-base": BASE,
    "2025-prose": tuple(RULES),
}


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def _let(value: Column, body) -> Column:
    """``body`` over ``value`` evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the array.

    Windows are compared by 64-bit hash and sorted with their positions, so the cost is
    n log n in the text's length. Texts without a repeated window skip the sort.
    """

    def covered(windows: Column) -> Column:
        def repeated(e: Column, i: Column) -> Column:
            same = lambda j: F.get(windows, j)["w"] == e["w"]
            return F.coalesce(same(i - 1), F.lit(False)) | F.coalesce(same(i + 1), F.lit(False))

        spans = F.transform(F.filter(windows, repeated), lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    def count(hashes: Column) -> Column:
        marked = F.transform(hashes, lambda h, i: F.struct(h.alias("w"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(marked), covered)
        )

    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), count))


def judge(text: Column) -> Column:
    """The measurements of a text and its failure bits, as one struct.

    Each intermediate array is bound once, so neither a filter nor a projection over the
    struct can make Spark split the text again.
    """
    whole = F.coalesce(text, F.lit(""))

    def measured(t: Column) -> Column:
        left_by = lambda pattern: (F.length(t["text"]) - F.length(F.regexp_replace(t["text"], pattern, ""))).cast("long")
        return F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.concat_ws("", t["words"])).cast("long").alias("word_chars"),
            left_by(f"[{SYMBOLS}]+").alias("n_symbols"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            _repeat_words(t["words"]).cast("long").alias("n_repeat_words"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
            left_by(r"\p{Lu}+").alias("n_capitals"),
        )

    def with_bits(m: Column) -> Column:
        named = {name: m[name] for name in MEASURES}
        bits = F.lit(0)
        for i, fails in enumerate(RULES.values()):
            bits = bits.bitwiseOR(F.when(fails(**named), F.lit(1 << i)).otherwise(F.lit(0)))
        return F.struct(*[m[name].alias(name) for name in MEASURES], bits.cast("long").alias("failed_rules"))

    parts = F.struct(
        whole.alias("text"),
        F.array_remove(F.split(whole, SPACE), "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return _let(_let(parts, measured), with_bits)


def ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, the measurements and ``failed_rules``, a bit per failed rule.

    n_words, word_chars and n_symbols count over the whole text; n_lines counts the lines
    with a word and n_dup_lines those equal to an earlier one.
    """
    return docs.select(F.col(key), F.array(judge(F.col(text))).alias("judged")).select(key, F.inline("judged"))


def passes(policy: str, failed: str | Column = "failed_rules") -> Column:
    """Whether a ledger row passes every rule of a policy version."""
    column = F.col(failed) if isinstance(failed, str) else failed
    return column.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes, from the bits alone.

    Per rule: documents failing it (``rejected``) and documents only it rejects
    (``rejected_alone``), which a policy without the rule would keep. The ledger is first
    reduced to one row per distinct set of failure bits.
    """
    chosen = mask(POLICIES[policy])
    sets = ledger_rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(chosen)).alias("failed")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]])
    per = sets.select("failed", "n", F.inline(rules))
    hit = per["failed"].bitwiseAND(per["bit"]) != 0
    return per.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, per["n"])), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(per["failed"] == per["bit"], per["n"])), F.lit(0)).alias("rejected_alone"),
    )


def keep_passing(docs: DataFrame, policy: str = "2025-prose", text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their columns unchanged."""
    return docs.where(passes(policy, judge(F.col(text))["failed_rules"]))
