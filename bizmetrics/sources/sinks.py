"""Sinks: versioned Parquet tables, day-partitioned marts and a JDBC publisher.

Plain Parquet cannot update rows in place, and a job must never overwrite the
folder it is reading. A ``VersionedTable`` therefore writes every new state of a
table to its own ``v=<sequence>`` folder and readers open the newest folder that
holds a ``_SUCCESS`` marker, so a half-written version is never visible.
"""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{20})-[0-9a-f]{8}$")


class VersionedTable:
    """A table kept as successive immutable Parquet versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[str]:
        """Committed version folders, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        names = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if _VERSION.match(name) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
        return [os.path.join(self.root, n) for n in sorted(names)]

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, schema=None) -> DataFrame:
        latest = self.versions()[-1]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(latest)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its folder."""
        seq = f"{time.time_ns():020d}"
        path = os.path.join(self.root, f"v={seq}-{uuid.uuid4().hex[:8]}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], spread_by: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite: rebuilding one day rewrites that day's folder and
    leaves every other day untouched. Rows are range-partitioned on the partition
    columns and then ``spread_by``, so each task writes a few contiguous folders
    and a large folder is split across several tasks instead of landing in one.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *partition_by, *(spread_by or []))
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               max_connections: int = 8, batch_size: int = 10_000) -> None:
    """Publish ``df`` to ``table`` so readers never see a half-written table.

    Rows go first to a staging table, written in batches by at most
    ``max_connections`` parallel connections; the target is then replaced by the
    staging table with one rename inside a transaction on the database.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    (df.repartition(max_connections).write.format("jdbc")
     .option("url", url).option("dbtable", staging).option("batchsize", batch_size)
     .option("numPartitions", max_connections).option("truncate", "false")
     .options(**props).mode("overwrite").save())
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        if url.startswith("jdbc:postgresql:"):
            stmt.executeUpdate(f"DROP TABLE IF EXISTS {table}")
            stmt.executeUpdate(f"ALTER TABLE {staging} RENAME TO {table}")
        else:
            rs = conn.getMetaData().getTables(None, None, table.upper(), None)
            if rs.next():
                stmt.executeUpdate(f"DROP TABLE {table}")
            stmt.executeUpdate(f"RENAME TABLE {staging} TO {table}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
