"""Help with writing files: copies of wide tables, and one file made of many parts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BUFFER = 1 << 20
_WHOLE_STAGE = "spark.sql.codegen.wholeStage"


@contextmanager
def copying_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Copy the rows of wide tables a few columns at a time, for the writes of this block.

    Spark otherwise generates one method that copies a whole row.  With dozens of text columns, the JVM
    optimizes it late or never, and runs it several times slower until then.  This is for plain copies:
    columns that are computed take longer this way.
    """
    before = spark.conf.get(_WHOLE_STAGE)
    spark.conf.set(_WHOLE_STAGE, "false")
    try:
        yield
    finally:
        spark.conf.set(_WHOLE_STAGE, before)


def join_parts(spark: SparkSession, folder: str, target: str, first_line: str) -> None:
    """Make `target` of a line and the part files of `folder`, in the order of the partitions.

    Bytes are copied from file to file as they are; no row is read.  The new file replaces an older one
    only when it is complete.
    """
    fs, io = spark._jvm.org.apache.hadoop.fs, spark._jvm.org.apache.hadoop.io
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    source, goal = fs.Path(folder), fs.Path(target)
    partial = fs.Path(f"{target}.{uuid.uuid4().hex}")
    files = source.getFileSystem(conf)
    parts = {status.getPath().getName(): status.getPath() for status in files.listStatus(source)}
    out = goal.getFileSystem(conf).create(partial, False)
    try:
        out.write(bytearray(first_line.encode("utf-8")))
        for name in sorted(n for n in parts if n.startswith("part-")):
            part = files.open(parts[name])
            try:
                io.IOUtils.copyBytes(part, out, _BUFFER, False)
            finally:
                part.close()
    finally:
        out.close()
    replace = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    replace[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(partial.getFileSystem(conf).getUri(), conf).rename(partial, goal, replace)
