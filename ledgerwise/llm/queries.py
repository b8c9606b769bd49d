"""Corpus jobs: each takes (spark, folder of tables) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import alignment, decontaminate, language, lines, pages, pieces, quality, search, shards, similar, substrings, tokens, toxicity
from ledgerwise.sources.snapshot import work_dir

POLICY = "2025-prose"
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document, to plan training budgets."""
    return tokens.token_counts(_table(spark, folder, "documents"), tokens.vocabulary(pieces.default_model()))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measurements, failure bits and verdict."""
    judged = quality.ledger(_table(spark, folder, "documents"))
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id",
        *measured,
        (~quality.passes("2025-base")).alias("base_failed"),
        quality.passes(POLICY).alias("kept"),
        "failed_rules",
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items they come from."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model).select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and what they decode to, as digests."""
    encoded = pieces.encode(_table(spark, folder, "documents"), pieces.default_model())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest doc_id."""
    docs = _table(spark, folder, "documents")
    found = similar.groups(docs.select(F.col("doc_id").alias("key"), "text"))
    return found.select(F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("group").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document already has, as a digest."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, as a digest."""
    cut = lines.remove_later_matches(_table(spark, folder, "documents"))
    return cut.select("doc_id", "removed_lines", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = shards.shard(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        F.col("text_crc32").cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without menus, adverts and other boilerplate."""
    table = _table(spark, folder, "pages")
    found = pages.extract(table, pages.fit(pages.sample_labelled(table)))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, to carry token-level data from one to the other."""
    aligned = alignment.align(_table(spark, folder, "documents"), alignment.read_tokenizers(), work_dir(spark, "alignment"))
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see where its answers may come from."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labelled documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
