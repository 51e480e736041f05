"""File fingerprints and file listings. Files are listed as metadata and read inside tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files up to this size are hashed as one value of the binaryFile source, larger ones in chunks.
WHOLE_FILE_BYTES = 256 << 20
CHUNK_BYTES = 8 << 20
FINGERPRINT = "path string, size long, sha256 string"


def _binary(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)


def _hash_in_chunks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        digests = []
        for path in files["path"]:
            system, name = fs.FileSystem.from_uri(path)
            digest = hashlib.sha256()
            with system.open_input_stream(name) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    digest.update(chunk)
            digests.append(digest.hexdigest())
        yield files.assign(sha256=digests)


def fingerprint(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per file under ``paths``: path, size in bytes, SHA-256 of the whole content.

    Each file is read once, in a task. Large files are opened there through pyarrow, which must
    know their store (local or mounted folders, HDFS, S3, GCS)."""
    path = F.regexp_replace("path", r"^file:/+", "/").alias("path")
    # The length filter is applied to the listing, so larger files are not loaded.
    small = _binary(spark, paths).filter(F.col("length") <= WHOLE_FILE_BYTES)
    result = small.select(path, F.col("length").alias("size"), F.sha2("content", 256).alias("sha256"))
    # Spark's file scans skip empty files.
    others = [f for f in _listed(spark, paths) if f[1] == 0 or f[1] > WHOLE_FILE_BYTES]
    if not others:
        return result
    rest = spark.createDataFrame(others, "path string, size long").select(path, "size").repartition(len(others), "path")
    return result.unionByName(rest.mapInPandas(_hash_in_chunks, FINGERPRINT))


def _listed(spark: SparkSession, paths: str | Sequence[str]) -> list[tuple[str, int]]:
    """Path and size of every file under ``paths``; hidden ones are left out, as in Spark's scans."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for root in [paths] if isinstance(paths, str) else paths:
        top = hadoop.Path(root)
        files = top.getFileSystem(conf)
        base = len(files.makeQualified(top).toString())
        listing = files.listFiles(top, True)
        while listing.hasNext():
            status = listing.next()
            name = status.getPath().toString()
            if not any(part.startswith(("_", ".")) for part in name[base:].split("/")):
                found.append((name, status.getLen()))
    return found


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """path, size_bytes and modified_at of every file under ``paths`` (content is not read)."""
    return _binary(spark, paths).select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )
