"""Derived tables reused while their inputs are unchanged.

A derived table (the municipal drought table, the section ranking) is written
together with a fingerprint of the input files it came from: their paths,
sizes and modification times. A later job that needs the same table reads it
back when the fingerprint still matches and rebuilds it otherwise.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hydrorank.functions import constants


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def input_fingerprint(spark: SparkSession, paths: Sequence[str], extra: str = "") -> str:
    """Hash of the default constants and of every input file's path, size and modification time (folders listed recursively)."""
    rules = sorted((name, repr(value)) for name, value in vars(constants).items() if name.isupper())
    parts = [extra, repr(rules)]
    for path in sorted(paths):
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{path}:absent")
            continue
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the newest build of the derived table named ``path``."""
    return (_read_text(spark, f"{path}.current") or f" {path}").split(" ", 1)[1]


def store_build(spark: SparkSession, path: str, table: DataFrame, fingerprint: str = "") -> DataFrame:
    """Write a new build of the table named ``path`` and return it read back.

    Every build has a folder of its own, so tables already handed out stay readable. The
    note of the newest one is written last, so a stopped build is never reused.
    """
    folder = f"{path}-{uuid.uuid4().hex}"
    table.write.parquet(folder)
    _write_text(spark, f"{path}.current", f"{fingerprint} {folder}")
    return spark.read.parquet(folder)


def reuse_or_build(spark: SparkSession, path: str, fingerprint: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The newest build of the table named ``path`` if its inputs are unchanged, else a new build."""
    if (_read_text(spark, f"{path}.current") or "").split(" ", 1)[0] != fingerprint:
        return store_build(spark, path, build(), fingerprint)
    return spark.read.parquet(current_folder(spark, path))
