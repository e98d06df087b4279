"""Broker transport: options and the record projection (no broker is reachable in tests)."""

from vidpulse.schemas import LOG_LINES
from vidpulse.streaming import kafka


def test_reader_starts_at_latest_without_saved_position():
    opts = kafka.topic_reader_options("b1:9092,b2:9092", "stats")
    assert opts["startingOffsets"] == "latest"
    assert opts["subscribe"] == "stats"
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"


def test_writer_keeps_progress_in_checkpoint():
    opts = kafka.topic_writer_options("b1:9092", "comments", "/shared/ck/comments")
    assert opts == {"kafka.bootstrap.servers": "b1:9092", "topic": "comments",
                    "checkpointLocation": "/shared/ck/comments"}


def test_lines_survive_record_round_trip(spark):
    lines = spark.createDataFrame([("1,2,3",), ("a, b,\t",), ("",)], LOG_LINES)
    back = kafka.as_lines(kafka.as_records(lines).selectExpr("CAST(value AS BINARY) AS value"))
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in lines.collect())
