"""Tables whose rows are replaced by key, load after load."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizmetrics.operators.dedup import latest_per_key, one_per_key


class SmallFile:
    """A short text on the storage that holds the tables, replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def read(self) -> str | None:
        if not self._fs.exists(self._path):
            return None
        stream = self._fs.open(self._path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Names in the folder of this path; none if there is no such folder."""
        return [status.getPath().getName() for status in self._fs.listStatus(self._path)] if self._fs.exists(self._path) else []


class UpsertTable:
    """Rows by key in hash buckets; a load writes what it brings and leaves the files of other loads alone.

    Each load is a folder of its own, divided by bucket. A manifest for each version names
    the loads that make up every bucket, and readers keep the newest row of each key:
    the greatest ``newest_by``, then the latest load. A bucket that has gathered ``max_loads``
    loads is merged into one by the next load that touches it, so readers never merge
    many. Older versions stay readable as long as their files are kept.

    Rows of one key have to agree in ``bucket_by`` (by default the first key column). Reading what
    belongs to given keys opens only the buckets of those keys and drops other rows before it looks for the newest.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], newest_by: Sequence[str] = (),
                 bucket_by: Sequence[str] = (), n_buckets: int = 32, max_loads: int = 8):
        self.spark, self.root, self.keys, self.newest_by = spark, root, list(keys), list(newest_by)
        self.bucket_by, self.n_buckets, self.max_loads = list(bucket_by) or self.keys[:1], n_buckets, max_loads

    def versions(self) -> list[int]:
        return sorted(int(name) for name in SmallFile(self.spark, f"{self.root}/_versions").names() if name.isdigit())

    def exists(self) -> bool:
        return bool(self.versions())

    def _manifest(self, version: int | None) -> dict:
        version = self.versions()[-1] if version is None else version
        return json.loads(SmallFile(self.spark, f"{self.root}/_versions/{version}").read())

    def _bucket(self, schema: T.StructType, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c).cast(schema[c].dataType) for c in self.bucket_by]), F.lit(n_buckets)).cast("int")

    def _write(self, rows: DataFrame, load: int, bucket: Column | str) -> list[str]:
        """Write one load and return the buckets that it touched."""
        folder = f"{self.root}/in_load={load}"
        (rows.withColumn("in_bucket", F.col(bucket) if isinstance(bucket, str) else bucket).hint("rebalance", F.col("in_bucket"))
         .write.mode("overwrite").partitionBy("in_bucket").parquet(folder))
        return self._buckets_of(load)

    def _buckets_of(self, load: int) -> list[str]:
        names = SmallFile(self.spark, f"{self.root}/in_load={load}").names()
        return [name.removeprefix("in_bucket=") for name in names if name.startswith("in_bucket=")]

    def upsert(self, rows: DataFrame, version: int | None = None) -> int:
        """Load rows as the given version, by default the next one, and return its number.

        A version that has been completed is left as it is, so a load can be repeated.
        """
        done = self.versions()
        version = version if version is not None else done[-1] + 1 if done else 0
        if version in done:
            return version
        before = [v for v in done if v < version]
        manifest = (self._manifest(before[-1]) if before else
                    {"schema": json.loads(rows.schema.json()), "n_buckets": self.n_buckets, "loads": {}})
        schema, loads = T.StructType.fromJson(manifest["schema"]), manifest["loads"]
        rows = rows.select(*schema.names)
        rows = latest_per_key(rows, self.keys, self.newest_by) if self.newest_by else one_per_key(rows, self.keys)
        touched = self._write(rows, 2 * version, self._bucket(schema, manifest["n_buckets"]))
        for bucket in touched:
            loads.setdefault(bucket, []).append(2 * version)
        full = [bucket for bucket in touched if len(loads[bucket]) > self.max_loads]
        if full:
            self._write(self._current(manifest, full), 2 * version + 1, self._bucket(schema, manifest["n_buckets"]))
            loads.update({bucket: [2 * version + 1] for bucket in full})
        SmallFile(self.spark, f"{self.root}/_versions/{version}").write(json.dumps(manifest))
        return version

    def _stored(self, schema: T.StructType, buckets_of: dict[int, list[int]]) -> DataFrame:
        """Rows of the given loads and buckets, with the load's number."""
        places = T.StructType(schema.fields + [T.StructField("in_load", T.IntegerType()), T.StructField("in_bucket", T.IntegerType())])
        if not buckets_of:
            return self.spark.createDataFrame([], places).drop("in_bucket")
        wanted = F.lit(False)
        for load, buckets in buckets_of.items():
            wanted |= (F.col("in_load") == load) & F.col("in_bucket").isin(buckets)
        return (self.spark.read.schema(places).option("basePath", self.root)
                .parquet(*[f"{self.root}/in_load={load}" for load in buckets_of]).where(wanted).drop("in_bucket"))

    def _current(self, manifest: dict, buckets: Iterable[str], keys: DataFrame | None = None) -> DataFrame:
        def stored(places: dict[int, list[int]]) -> DataFrame:
            found = self._stored(schema, places)
            return found if keys is None else found.join(keys, self.bucket_by, "left_semi").select(*found.columns)

        schema = T.StructType.fromJson(manifest["schema"])
        whole, parts = {}, {}
        for bucket in buckets:
            loads = manifest["loads"].get(bucket, [])
            for load in loads:
                (whole if len(loads) == 1 else parts).setdefault(load, []).append(int(bucket))
        if not parts:
            return stored(whole).drop("in_load")
        merged = latest_per_key(stored(parts), self.keys, [*self.newest_by, "in_load"])
        return (stored(whole).unionByName(merged) if whole else merged).drop("in_load")

    def read(self, version: int | None = None, holding: DataFrame | None = None) -> DataFrame:
        """Current rows, or those of an older version; with ``holding``, only those with its ``bucket_by`` values."""
        manifest = self._manifest(version)
        if holding is None:
            return self._current(manifest, manifest["loads"])
        schema = T.StructType.fromJson(manifest["schema"])
        keys = holding.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in self.bucket_by]).distinct()
        buckets = keys.select(self._bucket(schema, manifest["n_buckets"])).distinct().collect()  # n_buckets at most
        return self._current(manifest, [str(r[0]) for r in buckets], keys)

    def read_before(self, version: int, holding: DataFrame | None = None) -> DataFrame | None:
        """The newest version below the given one, or None if there is none."""
        older = [v for v in self.versions() if v < version]
        return self.read(older[-1], holding) if older else None

    def read_change(self, version: int) -> DataFrame:
        """Rows with the ``bucket_by`` values of one version's load, as they were before it and as they are in it.

        ``was_current`` marks the rows of the version before and ``is_current`` those of this version; a row that the
        load left alone has both marks. So one reading of the older loads shows what changed.
        """
        schema = T.StructType.fromJson(self._manifest(version)["schema"])
        load = self._stored(schema, {2 * version: [int(b) for b in self._buckets_of(2 * version)]}).drop("in_load").dropna(subset=self.bucket_by)
        before = self.read_before(version, load)
        rows = load.withColumn("was_current", F.lit(False))
        if before is not None:
            rows = rows.unionByName(before.withColumn("was_current", F.lit(True)))
        newest = Window.partitionBy(*self.keys).orderBy(*[F.col(c).desc() for c in self.newest_by], "was_current")
        return rows.withColumn("is_current", F.row_number().over(newest) == 1)

    def loaded_since(self, version: int) -> DataFrame:
        """All rows that later loads brought, whether or not they are current."""
        manifest = self._manifest(None)
        buckets = {2 * v: [int(b) for b in self._buckets_of(2 * v)] for v in self.versions() if v > version}
        return self._stored(T.StructType.fromJson(manifest["schema"]), {load: found for load, found in buckets.items() if found}).drop("in_load")
