"""Tables that the corpus operators read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.session import fresh_folder
from retentio.sources.tables import read_table

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"
EMBEDDINGS = "embeddings"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DOCUMENTS)


def bounded_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks in batches of a few megabytes, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def saved(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    Later steps start from the written rows, so neither a lost executor nor a
    second use of the table repeats the work behind them.
    """
    folder = fresh_folder(df.sparkSession, f"llm/{purpose}")
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class GrowingTable:
    """A table that is written in several parts, and read in one scan however many there are."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self.parts, self.schema = spark, fresh_folder(spark, f"llm/{purpose}"), 0, None

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as one more part and read that part back."""
        part, self.parts, self.schema = f"{self.folder}/part={self.parts}", self.parts + 1, df.schema
        df.write.parquet(part)
        return self.spark.read.schema(df.schema).parquet(part)

    def read(self) -> DataFrame:
        """The rows of all parts so far."""
        return self.spark.read.schema(self.schema).parquet(self.folder).select(*self.schema.names)
