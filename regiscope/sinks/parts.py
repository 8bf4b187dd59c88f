"""A stored table divided into parts by a hash of its key, so that a change rewrites only the parts it touches.

Every commit writes new folders for the touched parts and then appends one file to the manifest that
names them; that file makes all of them current at once.  A commit can carry the stream batch that it
comes from and the rows which that batch set aside, so a batch that is delivered again is recognised.
One writer at a time; readers see the last commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PARTS = 64
_PART = "_part"
_ENTRY = "commit long, part int, parts int, path string, stream string, batch long, rejected string"


class PartedTable:
    def __init__(self, spark: SparkSession, root: str, key: str = "npi", parts: int = PARTS):
        """`parts` counts for a new table only; a stored one keeps its own number."""
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        manifest = self._manifest()
        stored = None if manifest is None else manifest.select("parts").first()
        self.parts = stored[0] if stored else parts
        self._written: set[str] = set()  # part folders that this object made and has not removed
        self._replaced: set[str] = set()  # those of them that the last commit replaced

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_ENTRY).parquet(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def paths(self) -> dict[int, str]:
        """Current folder of every part that has rows."""
        manifest = self._manifest()
        if manifest is None:
            return {}
        return dict(manifest.where("part is not null").groupBy("part")
                    .agg(F.max_by("path", "commit")).collect())

    def read(self, parts: list[int] | None = None) -> DataFrame | None:
        """The current rows, of all parts or of some; None when these have none."""
        paths = [path for part, path in self.paths().items() if parts is None or part in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def rejected(self) -> DataFrame | None:
        """All rows that committed batches set aside."""
        manifest = self._manifest()
        paths = [] if manifest is None else [r[0] for r in manifest.where("rejected is not null")
                                             .select("rejected").distinct().collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def has_batch(self, stream: str, batch: int) -> bool:
        manifest = self._manifest()
        return manifest is not None and not manifest.where(
            (F.col("stream") == stream) & (F.col("batch") == batch)).isEmpty()

    def commit(self, rows: DataFrame, stream: str | None = None, batch: int | None = None,
               rejected: DataFrame | None = None) -> None:
        """Replace the parts that `rows` fall into; `rows` holds these parts in full."""
        version = uuid.uuid4().hex
        path = f"{self.root}/data/{version}"
        rows.withColumn(_PART, self.part()).repartition(_PART).write.partitionBy(_PART).parquet(path)
        aside = None
        if rejected is not None:
            rejected.write.parquet(f"{self.root}/rejected/{version}")
            if not self.spark.read.parquet(f"{self.root}/rejected/{version}").isEmpty():
                aside = f"{self.root}/rejected/{version}"
        try:
            found = [r[0] for r in self.spark.read.parquet(path).select(_PART).distinct().collect()]
        except AnalysisException as error:  # no rows, so no files to infer columns from
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            found = []
        manifest, before = self._manifest(), self.paths()
        number = 1 + ((manifest.agg(F.max("commit")).first()[0] or 0) if manifest is not None else 0)
        made = {part: f"{path}/{_PART}={part}" for part in found}
        entries = [(number, part, self.parts, folder, stream, batch, aside) for part, folder in made.items()]
        entries = entries or [(number, None, self.parts, None, stream, batch, aside)]
        self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        self._written |= set(made.values())
        self._remove_old({before[part] for part in made if part in before} & self._written)

    def _remove_old(self, replaced: set[str]) -> None:
        """Remove part folders of this object's own commits, one commit after they were replaced."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for folder in self._replaced & self._written:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
            self._written.discard(folder)
        self._replaced = replaced

    def apply_batch(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
                    stream: str, batch: int, rejected: DataFrame | None = None) -> None:
        """Merge the changes of a stream batch into the parts that hold their keys, once.

        `merge` gets the stored rows of these parts and the changes, and returns the new rows.
        """
        if self.has_batch(stream, batch):
            return
        path = f"{self.root}/changes/{uuid.uuid4().hex}"  # read for the parts and for the merge
        changes.write.parquet(path)
        changes = self.spark.read.parquet(path)
        touched = [r[0] for r in changes.select(self.part()).distinct().collect()]
        stored = self.read(touched)
        if stored is None:
            stored = self.read().where("false")
        self.commit(merge(stored, changes), stream, batch, rejected)
