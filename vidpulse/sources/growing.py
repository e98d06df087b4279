"""A streaming source that follows one growing text file from a saved byte position.

Each row is a finished line with the byte at which it starts. What stands after
the last line feed is held back until the rest of that line has been written.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Bytes that one task reads.
SPLIT = 64 << 20
BLOCK = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


class Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class _Reader(DataSourceStreamReader):
    def __init__(self, path: str, split: int):
        self.path, self.split = path, split

    def initialOffset(self) -> dict:
        return {"at": 0}

    def latestOffset(self) -> dict:
        """The byte after the last line feed, searched from the end of the file."""
        store, path = open_store(self.path)
        info = store.get_file_info(path)
        end = info.size if info.type == fs.FileType.File else 0
        with store.open_input_file(path) if end else io.BytesIO() as file:
            while end:
                start = max(0, end - BLOCK)
                file.seek(start)
                found = file.read(end - start).rfind(b"\n")
                if found >= 0:
                    return {"at": start + found + 1}
                end = start
        return {"at": 0}

    def partitions(self, start: dict, end: dict) -> list[Range]:
        if end["at"] < start["at"]:
            raise ValueError(f"{self.path} has become shorter: read up to byte {start['at']}, lines now end at {end['at']}")
        return [Range(at, min(at + self.split, end["at"])) for at in range(start["at"], end["at"], self.split)]

    def read(self, partition: Range) -> Iterator[tuple[int, str]]:
        """The lines that start in the range; the last one may end beyond it."""
        store, path = open_store(self.path)
        with io.BufferedReader(store.open_input_file(path), BLOCK) as file:
            at = partition.start
            if at:
                file.seek(at - 1)
                at += len(file.readline()) - 1
            while at < partition.end:
                line = file.readline()
                yield at, line[:-1].decode("utf-8", "replace")
                at += len(line)


class GrowingLines(DataSource):
    """``spark.readStream.format("growing_lines").load(path)``, once the class is registered with the session."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "at long, line string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _Reader(self.options["path"], int(self.options.get("split", SPLIT)))
