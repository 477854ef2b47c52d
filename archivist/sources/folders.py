"""Real archive folders as a manifest: the tasks list the folders and read sizes and times.

Spark's file sources skip names that start with a dot or an underscore, and
archives hold such files, so folders are listed with the operating system's
own call. One task lists a folder's names, which is quick; their sizes and
times, which take a call each, are read by many.
"""

from __future__ import annotations

import os
import re
import stat
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivist.session import run_dir
from archivist.sources.manifest import load_archive_manifest, write_manifest

BATCH_FILES = 10_000


def local_path(folder: str) -> str:
    """The path of a folder given as a path or as a file: URI; other URIs are an error, not an empty folder."""
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):/", folder)
    if scheme and scheme[1].lower() != "file":
        raise ValueError(f"{folder}: only local and mounted folders can be listed, not {scheme[1]}:")
    return re.sub(r"^file:/+", "/", folder, flags=re.IGNORECASE)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_FILES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema=schema)


def list_folders(folders: DataFrame) -> DataFrame:
    """The regular files directly in each folder of `folders` (account_id, path).

    Returns account_id, file_name, size_bytes, modified_at (UTC, whole
    seconds) and is_dir, as a folder listing has them. Every task must be able
    to reach the folders, for example through a network mount. A folder that
    doesn't exist holds no files; one that can't be read is an error, and so
    is a path in a store that isn't mounted. Bytes of a name that aren't UTF-8
    are written as `\\xNN`.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[tuple]:
            for batch in batches:
                for account, path in zip(*(column.to_pylist() for column in batch.columns)):
                    folder = os.fsencode(local_path(path))
                    try:
                        found = os.scandir(folder)
                    except FileNotFoundError:
                        continue
                    with found:
                        for entry in found:
                            yield account, os.path.join(folder, entry.name)
        return _batches(entries(), pa.schema([("account_id", pa.int64()), ("path", pa.binary())]))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def files() -> Iterator[tuple]:
            for batch in batches:
                for account, path in zip(*(column.to_pylist() for column in batch.columns)):
                    try:
                        found = os.stat(path)
                    except FileNotFoundError:  # deleted since it was listed, or a link to nothing
                        continue
                    if stat.S_ISREG(found.st_mode):
                        name = os.path.basename(path).decode(errors="backslashreplace")
                        yield account, name, found.st_size, found.st_mtime_ns // 10**9 * 10**6
        return _batches(files(), pa.schema([("account_id", pa.int64()), ("file_name", pa.string()), ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us"))]))

    known = folders.select(F.col("account_id").cast("long"), "path").where("path is not null").distinct()
    tasks = int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = known.mapInArrow(names, "account_id long, path binary").repartition(tasks, "path")
    found = listed.mapInArrow(sizes, "account_id long, file_name string, size_bytes long, modified_at timestamp_ntz")
    return found.withColumn("is_dir", F.lit(False))


def folder_manifest(folders: DataFrame) -> DataFrame:
    """Store the manifest of the archive folders in `folders` (account_id, path) and return it."""
    spark = folders.sparkSession
    out = run_dir(spark, "folder_manifest")
    write_manifest(load_archive_manifest(list_folders(folders)), out)
    return spark.read.parquet(out)
