"""Storage helpers for jobs that write: work folders, markers and atomic pointers.

Paths go through Hadoop's ``FileSystem`` API, so the same code works on local disk, HDFS
or an object store. Work folders live under the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for lineage cuts and job state; only when the session names
none, in a local run only, is a private temporary folder taken and registered there.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a new temporary one if unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="creditlens-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run of a job under the checkpoint root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{checkpoint_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_and_path(spark, src)
    return bool(fs.rename(p, _fs_and_path(spark, dst)[1]))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging left behind by a failed step)."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    """Write a small UTF-8 text file (markers, pointers, manifests)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def replace_pointer(spark: SparkSession, pointer: str, value: str) -> None:
    """Point ``pointer`` at ``value``: write a sibling file, then rename it over the old one."""
    tmp = f"{pointer}.{uuid.uuid4().hex[:8]}.tmp"
    write_text(spark, tmp, value)
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    option = getattr(hadoop, "Options$Rename")
    options = context._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    target = _fs_and_path(spark, pointer)[0].makeQualified(hadoop.Path(pointer))
    source = _fs_and_path(spark, tmp)[0].makeQualified(hadoop.Path(tmp))
    hadoop.FileContext.getFileContext(target.toUri(), context._jsc.hadoopConfiguration()).rename(source, target, options)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size of every file below a folder, empty ones included."""
    fs, p = _fs_and_path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append((str(status.getPath().toString()), int(status.getLen())))
    return found
