"""One file that grows by appended lines, some of them in two pieces."""

import time

import pytest

from vidpulse.sources.growing import GrowingLines
from vidpulse.streaming.growing import follow_growing_file, served_lines


def append(path, data):
    with open(path, "ab") as file:
        file.write(data)


def test_lines_are_served_once_and_whole(spark, tmp_path):
    path, table, checkpoint = (str(tmp_path / name) for name in ("log.txt", "table", "checkpoint"))
    append(path, "first\nsecond, with é".encode())
    query = follow_growing_file(spark, path, table, checkpoint, every="0 seconds")
    query.processAllAvailable()
    assert [row["line"] for row in served_lines(spark, table).collect()] == ["first"]
    append(path, " and its end\r\n\nfirst\nhalf ".encode())
    deadline = time.monotonic() + 60
    while served_lines(spark, table).count() < 4 and time.monotonic() < deadline:
        time.sleep(0.5)
    assert query.isActive
    query.stop()
    append(path, b"done\nnever ended")
    for _ in range(2):
        follow_growing_file(spark, path, table, checkpoint, every=None)
    assert sorted(map(tuple, served_lines(spark, table).collect())) == [
        (1, "first"), (2, "second, with é and its end\r"), (3, ""), (4, "first"), (5, "half done")]


def test_tasks_read_their_part_of_the_file(tmp_path):
    path = str(tmp_path / "log.txt")
    lines = [f"{i} " + "x" * (i % 13) for i in range(200)]
    append(path, "\n".join(lines).encode() + b"\n")
    for split in (1, 7, 50, 10_000):
        reader = GrowingLines({"path": path, "split": str(split)}).streamReader(None)
        found = [row for part in reader.partitions(reader.initialOffset(), reader.latestOffset()) for row in reader.read(part)]
        assert [line for _, line in found] == lines
    with pytest.raises(ValueError, match="shorter"):
        reader.partitions({"at": 10_000}, reader.latestOffset())


def test_nothing_there_yet(tmp_path):
    reader = GrowingLines({"path": str(tmp_path / "missing.txt")}).streamReader(None)
    assert reader.latestOffset() == {"at": 0} and reader.partitions({"at": 0}, {"at": 0}) == []
    append(str(tmp_path / "missing.txt"), b"not ended")
    assert reader.latestOffset() == {"at": 0}
