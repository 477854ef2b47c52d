"""Byte streams for tasks that read or write formats Spark has no data source for.

Paths are URIs of any store that pyarrow supports (local or shared folders,
HDFS, object stores); Spark lists the files and deals them to the tasks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of `uri` and the path in it."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[fs.NativeFile]:
    """A stream whose file appears under its name only once it is complete.

    Until then the name starts with an underscore, which Spark's readers skip,
    so what a lost task leaves behind is never read. A repeated task replaces
    the file with the same content.
    """
    files, path = store(folder)
    files.create_dir(path, recursive=True)
    draft = f"{path}/_{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        yield out
    files.move(draft, f"{path}/{name}")


def write_texts(lines: DataFrame, folder: str) -> None:
    """Write one UTF-8 text file for each `name` in `lines` (name, place, line), its lines in the order of `place`.

    Each line ends with a line feed. A null line adds nothing, so that a file
    can be empty. One task writes a file, as a stream.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for name, own in groupby(rows, key=itemgetter(0)):
            with new_file(folder, name) as out:
                for _, line in own:
                    if line is not None:
                        out.write(line.encode() + b"\n")
            yield pa.RecordBatch.from_pydict({"name": [name]})

    ordered = lines.select("name", "place", "line").repartition("name").sortWithinPartitions("name", "place")
    ordered.select("name", "line").mapInArrow(write, "name string").write.format("noop").mode("overwrite").save()
