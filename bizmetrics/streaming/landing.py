"""Landing folders and append-only tables shared by the incremental loads.

Every arriving copy of a file lands in a folder of its own, named for its arrival and its
original name, so a file that is sent again is picked up again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.session import session_settings

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def copy_folder(file_name: Column, arrived_at: Column) -> Column:
    """``<microseconds>-<name in hex>``: the value of ``copy=`` in the folder of one copy of a file."""
    return F.concat(F.unix_micros(arrived_at).cast("string"), F.lit("-"), F.lower(F.hex(F.encode(file_name, "UTF-8"))))


def read_landed_text(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Stream of landed text files: one row per file with file_name, arrived_at and the whole text."""
    reader = spark.readStream.schema(TEXT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = r"/copy=([0-9]+)-([0-9a-f]*)/[^/]*$"
    path = F.col("_metadata.file_path")
    return reader.text(landing, wholetext=True).select(
        F.decode(F.unhex(F.regexp_extract(path, folder, 2)), "UTF-8").alias("file_name"),
        F.timestamp_micros(F.regexp_extract(path, folder, 1).cast("bigint")).alias("arrived_at"), F.col("value").alias("text"))


def split_lines(files: DataFrame) -> DataFrame:
    """One row per line of each landed file: file_name, arrived_at, line_no (from 1), line (without \\n)."""
    body = F.regexp_replace("text", "\n$", "")
    return files.select("file_name", "arrived_at", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")).select(
        "file_name", "arrived_at", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def process_landed_lines(spark: SparkSession, landing: str, process: Callable[[DataFrame, int], None], checkpoint: str,
                         max_files: int | None = None) -> None:
    """Give the lines of every file landed so far to ``process``, batch by batch, then stop; a later call resumes.

    Each file has a folder of its own, and Spark would list nearly every folder in a task
    of its own. Here a few tasks for each core list them all.
    """
    listing = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism)}
    with session_settings(spark, listing):
        query = (split_lines(read_landed_text(spark, landing, max_files)).writeStream.foreachBatch(process)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


class BatchTable:
    """Rows that micro-batches only ever add, one partition ``batch=<n>`` each.

    A write replaces its own batch's partition, so a batch that is replayed after a
    failure leaves the same rows.
    """

    def __init__(self, root: str, schema: T.StructType):
        self.root, self.schema = root, schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.root)
