"""Tables in hash buckets, of which an update rewrites only those that it changes.

Each version of a bucket is a folder. A small table lists every bucket's
current folder; it is replaced atomically once new folders are complete, so
readers see the table before or after an update, and a stopped update leaves it
as it was. Folders of earlier versions stay until an operator prunes them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parley.session import job_dir
from parley.sources.sinks import replace_table

BUCKET = "_bucket"
BUCKET_ROWS = 100_000
LEAST_BUCKETS = 64


class BucketTable:
    """A table whose rows lie in the bucket of their ``keys``.

    One task handles a bucket, so unless ``buckets`` is given, their number
    follows the number of rows whenever the whole table is written.
    """

    def __init__(self, spark: SparkSession, name: str, keys: list[str], buckets: int | None = None) -> None:
        self.spark, self.name, self.keys, self.buckets = spark, name, keys, buckets
        self.listing = f"{name}_buckets"

    def number(self) -> int:
        """How many buckets the written table has."""
        listed = self.spark.table(self.listing).filter("schema is not null").first()["bucket"]
        return self.buckets or listed or LEAST_BUCKETS

    def bucket(self, number: int) -> Column:
        """The bucket, of so many, of a row with the key columns."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(number)).cast("int")

    def folders(self) -> dict[int, str]:
        """The current folder of every bucket that holds rows."""
        rows = self.spark.table(self.listing).filter("folder is not null").collect()
        return {row["bucket"]: row["folder"] for row in rows}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        schema = StructType.fromJson(json.loads(self.spark.table(self.listing).filter("schema is not null").first()["schema"]))
        folders = [folder for bucket, folder in self.folders().items() if buckets is None or bucket in set(buckets)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table."""
        number = self.buckets or max(LEAST_BUCKETS, math.ceil(rows.count() / BUCKET_ROWS))
        self._list(self._store(rows, number), rows, number)
        return self.read()

    def rewrite(self, buckets: list[int], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the rows of some buckets by what ``change`` makes of them; all others stay as they are."""
        if buckets:
            kept = {bucket: folder for bucket, folder in self.folders().items() if bucket not in set(buckets)}
            rows, number = change(self.read(buckets)), self.number()
            self._list(kept | self._store(rows, number), rows, number)
        return self.read()

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Add rows, with ``merge`` choosing among the old and new rows of each key."""
        return self.rewrite(self.touched(rows), lambda old: merge(old.unionByName(rows)))

    def delete(self, keys: DataFrame) -> DataFrame:
        """Delete the rows whose key is among ``keys``."""
        return self.rewrite(self.touched(keys), lambda old: old.join(keys.select(*self.keys), self.keys, "left_anti"))

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that rows with these keys lie in: one number for each bucket at most."""
        return [row[0] for row in rows.select(self.bucket(self.number())).distinct().collect()]

    def _store(self, rows: DataFrame, number: int) -> dict[int, str]:
        version = f"{job_dir(self.spark, 'bucket_tables')}/{self.name}/version={uuid.uuid4().hex}"
        stored = rows.withColumn(BUCKET, self.bucket(number)).repartition(number, BUCKET)
        stored.write.partitionBy(BUCKET).parquet(version)
        written = self.spark.read.schema(f"{BUCKET} int").option("basePath", version).parquet(version)
        return {row[0]: f"{version}/{BUCKET}={row[0]}" for row in written.distinct().collect()}

    def _list(self, folders: dict[int, str], rows: DataFrame, number: int) -> None:
        # The row with the schema has the number of buckets in place of a bucket.
        entries = [(number, None, rows.schema.json()), *((bucket, folder, None) for bucket, folder in sorted(folders.items()))]
        listing = self.spark.createDataFrame(entries, "bucket int, folder string, schema string")
        replace_table(self.spark, listing.coalesce(1), self.listing, job_dir(self.spark, "bucket_tables"))
