"""Intermediate tables and files in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from fraudlens.session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    Later steps then start from files that survive the loss of an executor,
    and nothing before them is computed twice.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as URI or plain path (local, HDFS, S3 and so on)."""
    if ":" not in uri.split("/", 1)[0]:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def new_file_name(stem: str, suffix: str) -> str:
    """A name that no other attempt of the same task uses, so retried tasks never share a file."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"
