"""From raw documents to training tokens.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, with
their columns. ``run`` writes every stage's result as Parquet and reads it back, so a stage
starts from stored rows and a lost executor never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import decontaminate, lines, pieces, quality, similar
from ledgerwise.sources.snapshot import work_dir


def keep_good_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_passing(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those with nothing left go."""
    cut = lines.remove_later_matches(docs)
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, once if its row is repeated."""
    found = similar.groups(docs.where("doc_id is not null").select(F.col("doc_id").alias("key"), "text"))
    copies = found.where("key <> group").select(F.col("key").alias("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = found.groupBy("key").count().where("count > 1").select(F.col("key").alias("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionAll(once)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed as unsigned 32-bit little-endian integers."""
    encoded = pieces.encode(docs, pieces.default_model())
    return encoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_prose),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
