"""A versioned table store on plain files: write a new version, then switch to it.

Each table version is written to its own folder.  A version becomes current only when a
row naming it is appended to the store's manifest, after its data is fully written, so
a failed or stopped run leaves the previous version current and a rerun simply writes
and commits a new one.  Old versions are kept; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST = "_manifest"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{MANIFEST}")
        except AnalysisException:
            return None

    def current_paths(self, name: str) -> list[str]:
        """Folders of the current version: the last full write and what was appended to it."""
        manifest = self._manifest()
        if manifest is None:
            return []
        paths: list[str] = []
        for row in manifest.where(F.col("table") == name).orderBy("version").collect():
            paths = [*paths, row["path"]] if row["appended"] else [row["path"]]
        return paths

    def read(self, name: str) -> DataFrame | None:
        paths = self.current_paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, name: str, df: DataFrame, keep_when_empty: bool = True,
              analyze: bool = False, append: bool = False) -> int:
        """Write `df` as a new version of table `name` and make it current.

        Returns the rows written.  With `append`, the stored rows stay and `df` is added to them
        in one commit.  With `keep_when_empty`, an empty input is not committed, so the stored
        table stays as it was.  With `analyze`, the version is registered in the catalog and its
        statistics are computed for the optimizer.
        """
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/v={version}"
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        if rows == 0 and keep_when_empty:
            return 0
        entry = self.spark.createDataFrame(
            [(name, version, path, rows, append)],
            "table string, version string, path string, rows bigint, appended boolean")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{MANIFEST}")
        if analyze:
            self.analyze(name, path)
        return rows

    def analyze(self, name: str, path: str, database: str = "regiscope_store") -> None:
        """Register the version as an external catalog table and compute its statistics."""
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
                raise ValueError(f"{qualified} exists and is not a store table")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet")
        spark.sql(f"ANALYZE TABLE {qualified} COMPUTE STATISTICS")
