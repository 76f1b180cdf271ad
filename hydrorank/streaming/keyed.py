"""Current rows by key, kept as a stream changes them.

Every micro-batch writes the rows it changed to a folder of its own; a batch that is run
again after a failure replaces exactly that folder. After a number of batches the newest row of
each key is gathered in one table, and older batches are not read any more. All tables are
dealt into buckets by their first key, so a batch reads only the buckets of the keys it
changes, however long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrorank.sources.tables import child_folders


class KeyedRows:
    """Rows of which the newest one of each key counts, under one folder.

    The schema is given, as a batch may hold no rows to tell it from. With ``merge``, a function
    from any rows to one row per key, all rows of a key count: a batch then holds only what it adds.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], buckets: int = 16, gather_every: int = 20,
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.merge = merge
        self.spark, self.path, self.schema, self.keys, self.buckets, self.gather_every = spark, path, schema, list(keys), buckets, gather_every

    def bucket(self):
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        # Rebalancing splits the bucket of a key with very many rows over several files.
        (rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{kind}/batch={batch_id}"))

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows that a batch changed and return them read back."""
        self._write(rows, "changes", batch_id)
        if batch_id % self.gather_every == self.gather_every - 1:
            self._write(self.current(batch_id), "gathered", batch_id)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/changes/batch={batch_id}")

    def touched(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """The current rows of every first key that occurs in ``changed``, the stored rows of batch ``batch_id``."""
        if child_folders(self.spark, f"{self.path}/changes", "batch=")[0] == batch_id:
            return changed  # There is nothing older to combine them with.
        return self.current(batch_id, like=changed)

    def current(self, upto: int | None = None, like: DataFrame | None = None) -> DataFrame:
        """The newest row of every key after batch ``upto`` (all batches by default).

        With ``like``, only rows whose first key occurs in it.
        """
        finished = lambda kind: [b for b in child_folders(self.spark, f"{self.path}/{kind}", "batch=") if upto is None or b <= upto]
        # A batch that is run again writes its own gathered table anew and must not read it.
        gathered = max((b for b in finished("gathered") if b != upto), default=-1)
        folders = [f"{self.path}/changes/batch={b}" for b in finished("changes") if b > gathered]
        schema = StructType([*self.schema, *StructType.fromDDL("batch int, bucket int")])
        entries = self.spark.createDataFrame([], schema)
        for kind, written in (("gathered", [f"{self.path}/gathered/batch={gathered}"] if gathered >= 0 else []), ("changes", folders)):
            if written:
                entries = entries.unionByName(self.spark.read.schema(schema).option("basePath", f"{self.path}/{kind}").parquet(*written))
        if like is not None:
            wanted = like.select(self.keys[0]).distinct()
            buckets = [r[0] for r in wanted.select(self.bucket()).distinct().collect()]
            entries = entries.where(F.col("bucket").isin(buckets)).join(wanted, self.keys[0], "left_semi")
        if gathered < 0 and len(folders) == 1 or gathered >= 0 and not folders:
            return entries.drop("batch", "bucket")  # One table has each key once.
        if self.merge:
            return self.merge(entries.drop("batch", "bucket"))
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        return entries.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", "batch", "bucket")
