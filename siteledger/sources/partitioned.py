"""A stored table that takes changes without rewriting the parts they don't touch.

Rows lie in parts, such as months, each in a folder of its own. A version is a
small file that names the current folder of every part. An upsert writes new
folders for the parts that its changes touch and then publishes the next
version, so readers see the table from before or after it, never a mix. Nothing
is overwritten or deleted: who reads an older version can go on reading it.

Two upserts at once can't both publish the same version; the later one fails
and can be run again. An upsert that fails before it publishes changes nothing.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"


class PartitionedTable:
    """Rows of ``schema`` under ``path``, told apart by ``key`` and dealt to parts by ``part``, a text that each row's own columns give."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str], part: Column):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.part = F.coalesce(part, F.lit("none")).alias(PART)
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---- versions

    def _version_path(self, version: int):
        return self._hadoop.Path(f"{self.path}/versions/{version:012d}.json")

    def version(self) -> int:
        """The latest version, 0 before the first upsert. Versions have no gaps, so few files are looked up."""
        has = lambda v: self._files.exists(self._version_path(v))
        step = 1
        while has(step):
            step *= 2
        low, high = step // 2, step  # low exists (or is 0), high doesn't
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if has(middle) else (low, middle)
        return low

    def parts(self, version: int | None = None) -> dict[str, str]:
        """The folder of every part in a version, the latest by default."""
        version = self.version() if version is None else version
        if not version:
            return {}
        return json.loads(self.spark.read.text(self._version_path(version).toString(), wholetext=True).first()[0])

    def _publish(self, version: int, parts: dict[str, str]) -> None:
        draft = self._hadoop.Path(f"{self.path}/versions/draft-{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(parts, sort_keys=True).encode()))
        out.close()
        folder = self._hadoop.FileContext.getFileContext(self._files.getUri(), self._files.getConf())
        no_options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        folder.rename(draft, self._version_path(version), no_options)  # fails if another upsert was first

    # ---- rows

    def read(self, version: int | None = None, only: set[str] | None = None) -> DataFrame:
        """The rows of a version (the latest by default), of all parts or of those in ``only``."""
        folders = [f"{self.path}/{folder}" for part, folder in self.parts(version).items() if only is None or part in only]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def upsert(self, rows: DataFrame, gone: DataFrame | None = None) -> DataFrame:
        """Insert ``rows`` or put them in place of those with their key, and remove the keys in ``gone``.

        Keys are never NULL, and each comes once in ``rows`` and ``gone`` together. Returns per part how many rows were
        added, replaced and removed. Rows that are stored already as they are don't count, so a repeated upsert changes nothing.
        """
        version = self.version()
        whole = F.struct(*self.schema.names)
        stored = self.read(version).select(*self.key, whole.alias("old"))
        incoming = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema)).select(*self.key, whole.alias("new"))
        changes = incoming.join(stored, self.key, "left").where(~F.col("new").eqNullSafe(F.col("old"))).select(*self.key, "new", "old")
        if gone is not None:
            changes = changes.unionByName(gone.select(*self.key).join(stored, self.key), allowMissingColumns=True)
        path = f"{self.path}/changes/{uuid.uuid4().hex}"
        changes.write.parquet(path)
        changes = self.spark.read.schema(changes.schema).parquet(path)

        sides = [changes.where(F.col(side).isNotNull()).select(f"{side}.*") for side in ("new", "old")]
        touched = {r[0] for r in sides[0].select(self.part).union(sides[1].select(self.part)).distinct().collect()}
        if touched:
            rest = self.read(version, touched).join(changes.select(*self.key), self.key, "left_anti")
            folder = f"data/{uuid.uuid4().hex}"
            # Rebalancing gives each part few files, and splits parts that are too large for one task.
            rest.unionByName(sides[0]).select("*", self.part).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.path}/{folder}")
            names = [s.getPath().getName() for s in self._files.listStatus(self._hadoop.Path(f"{self.path}/{folder}")) if s.isDirectory()]
            kept = {part: f for part, f in self.parts(version).items() if part not in touched}
            self._publish(version + 1, kept | {unquote(n.partition("=")[2]): f"{folder}/{n}" for n in names})

        count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
        each = changes.select(F.coalesce("new", "old").alias("row"), F.isnull("old").alias("is_new"), F.isnull("new").alias("is_gone"))
        each = each.select("row.*", "is_new", "is_gone").select(self.part, "is_new", "is_gone")
        return each.groupBy(PART).agg(count(F.col("is_new"), "added"), count(~F.col("is_new") & ~F.col("is_gone"), "replaced"), count(F.col("is_gone"), "removed"))
