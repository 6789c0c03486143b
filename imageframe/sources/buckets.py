"""Tables keyed by one column that are kept up to date by merges.

Rows are dealt to a fixed number of buckets by the hash of their key.  A
merge rewrites only the buckets that its changes fall into, in new folders,
and then commits by writing one small file that names the folder of every
bucket.  Readers see the last commit; a merge cut short changes nothing.

A commit also records how far each source of changes has got, so a batch that
a stream replays after a restart is recognised and skipped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.session import cut_lineage, hadoop_path, publish


class BucketTable:
    """One keyed table below ``root``.

    Choose ``buckets`` so that one of them, rewritten by a single task, stays
    within about a gigabyte; the number can't change later.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, buckets: int = 32):
        self.spark, self.root, self.key, self.schema, self.buckets = spark, root.rstrip("/"), key, schema, buckets

    def state(self) -> dict:
        """The last commit: its ``number``, the ``folders`` of the buckets and the last batch ``done`` for each source."""
        fs, folder = hadoop_path(self.spark, f"{self.root}/commits")
        commits = sorted(str(s.getPath().getName()) for s in fs.listStatus(folder)) if fs.exists(folder) else []
        commits = [name for name in commits if name.endswith(".json")]
        if not commits:
            return {"number": 0, "folders": {}, "done": {}}
        return json.loads(self.spark.read.text(f"{self.root}/commits/{commits[-1]}").first()[0])

    def _commit(self, state: dict) -> None:
        part = f"{self.root}/commits/.{uuid.uuid4().hex}.part"
        fs, path = hadoop_path(self.spark, part)
        out = fs.create(path, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        # Fails if another merge has committed under this number meanwhile.
        publish(self.spark, part, f"{self.root}/commits/{state['number']:012d}.json")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of the last commit, of all buckets or some."""
        folders = [f for b, f in self.state()["folders"].items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], done: dict[str, int]) -> list[int]:
        """Add ``changes`` to the rows of their buckets, let ``combine`` leave one row per key, and commit.

        ``done`` names the batch of each source that the changes complete; if
        an earlier commit has them all, nothing happens.  Returns the buckets
        rewritten.
        """
        state = self.state()
        if all(state["done"].get(source, -1) >= batch for source, batch in done.items()):
            return []
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        changes = cut_lineage(changes)
        touched = sorted(row[0] for row in changes.select(bucket).distinct().collect())
        if touched:
            rows = combine(self.read(touched).unionByName(changes, allowMissingColumns=True))
            data = f"{self.root}/data-{state['number'] + 1:012d}-{uuid.uuid4().hex[:8]}"
            rows.withColumn("bucket", bucket).repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(data)
            state["folders"] |= {str(b): f"{data}/bucket={b}" for b in touched}
        self._commit({"number": state["number"] + 1, "folders": state["folders"], "done": state["done"] | done})
        return touched
