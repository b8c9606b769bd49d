"""Looking at and clearing paths on whatever file system they are on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path on it."""
    jvm = spark.sparkContext._jvm
    located = jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there. Storage errors are raised, not taken for absence."""
    fs, located = _located(spark, path)
    return fs.exists(located)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether an existing path is a folder."""
    fs, located = _located(spark, path)
    return fs.getFileStatus(located).isDirectory()


def join_path(folder: str, *names: str) -> str:
    """A path below a folder, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


#: Whether Spark deletes a query's shuffle files as soon as it has run, not once its plan is garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder of intermediate tables that lasts as long as a ``with`` block.

    The folder is new, on the cluster's shared storage, and nobody else's: it is deleted at
    the end of the block. Results that outlive the block must not read from it.

    Inside the block, each query's shuffle files go when it has run, so that only the current
    step's shuffles take up disk. Running the same DataFrame twice there shuffles again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.tables = spark, folder, 0

    def __enter__(self) -> Scratch:
        self.dropped = self.spark.conf.get(DROP_SHUFFLES, "false")
        self.spark.conf.set(DROP_SHUFFLES, "true")
        return self

    def store(self, df):
        """Write a table as compressed Parquet and return it read back, with its lineage cut."""
        self.tables += 1
        path = join_path(self.folder, str(self.tables))
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        self.spark.conf.set(DROP_SHUFFLES, self.dropped)
        fs, located = _located(self.spark, self.folder)
        fs.delete(located, True)
