"""Replies and comment documents that arrive apart. The JSON and XML bodies are made up for the tests."""

import random

import pytest

from tests.test_ingest import doc, reply
from vidpulse.schemas import BULLET_RESPONSES, VIDEO_DIM, VIDEO_RESPONSES
from vidpulse.sources.tables import stream_parquet
from vidpulse.streaming import pairing

REPLIES = [(1, 7, 10, reply(7, 70, "first")), (2, 7, 20, reply(7, 70, "second")), (3, 8, 30, None), (4, 9, 5, reply(9, "null", "quiet")),
           (5, 7, 15, reply(7, 70, "no page")), (6, 7, 16, reply(7, 70, "failed page")), (1, 7, 10, reply(7, 70, "first"))]
PAGES = [(1, 70, doc("a", "b", "b")), (2, 70, doc("a", "b", "b", "c")), (6, 70, None), (2, 70, doc("a", "b", "b", "c")), (9, 90, doc("x"))]


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_and_restarts_give_the_same_tables(spark, tmp_path, seed):
    arrivals = [(VIDEO_RESPONSES, row) for row in REPLIES] + [(BULLET_RESPONSES, row) for row in PAGES]
    random.Random(seed).shuffle(arrivals)
    folders = {schema.simpleString(): str(tmp_path / name) for schema, name in ((VIDEO_RESPONSES, "replies"), (BULLET_RESPONSES, "pages"))}
    for schema in (VIDEO_RESPONSES, BULLET_RESPONSES):
        spark.createDataFrame([], schema).write.parquet(folders[schema.simpleString()])
    store = str(tmp_path / "store")
    for start in range(0, len(arrivals), 4):
        for schema, row in arrivals[start:start + 4]:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folders[schema.simpleString()])
        streams = [stream_parquet(spark, folders[schema.simpleString()], schema, 1) for schema in (VIDEO_RESPONSES, BULLET_RESPONSES)]
        pairing.live_response_ingest(*streams, store, str(tmp_path / "checkpoint"))
    snapshots = pairing.stored_snapshots(spark, store).select("fetch_id", "video_id", "ts_ms", "views", "comment_count")
    assert sorted(map(tuple, snapshots.collect())) == [(1, 7, 10, 5, 3), (2, 7, 20, 5, 4), (4, 9, 5, 5, 0)]
    comments = pairing.stored_comments(spark, store).select("fetch_id", "idx", "content")
    assert sorted(map(tuple, comments.collect())) == [(1, 1, "a"), (1, 2, "b"), (1, 3, "b"), (2, 4, "c")]
    known = spark.createDataFrame([(9, "known", "o", 0, 10)], VIDEO_DIM)
    assert sorted((row["video_id"], row["title"]) for row in pairing.stored_dimension(spark, store, known).collect()) == [(7, "first"), (9, "known")]
    assert spark.read.parquet(store + "/rejects").select("fetch_id", "reason").collect() == [(3, "no_body")]


def test_the_rows_of_a_batch_leave_the_state_along_one_path(spark, tmp_path, monkeypatch):
    plans, write = [], pairing.write_batch

    def noted(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(pairing, "write_batch", noted)
    streams = []
    for name, schema, rows in (("replies", VIDEO_RESPONSES, REPLIES), ("pages", BULLET_RESPONSES, PAGES)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        streams.append(stream_parquet(spark, str(tmp_path / name), schema))
    pairing.live_response_ingest(*streams, str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    # The first table that is written fills what the others read.
    assert plans[0].count("Scan ExistingRDD") == 1
    assert len(plans) == 4


def test_missing_values_and_copies_within_a_batch(spark, tmp_path):
    replies = [(1, None, 10, reply(7, 70, "no video")), (2, 7, None, reply(7, 70, "no time")), (3, None, None, None), (2, 7, None, reply(7, 70, "no time"))]
    pages = [(2, 70, doc("a")), (1, 70, doc("b", "b")), (1, 70, doc("b", "b")), (4, 70, doc("c"))]
    streams = []
    for name, schema, rows in (("replies", VIDEO_RESPONSES, replies), ("pages", BULLET_RESPONSES, pages)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        streams.append(stream_parquet(spark, str(tmp_path / name), schema))
    paired = pairing.pair_as_they_arrive(*streams).writeStream.format("memory").queryName("paired").trigger(availableNow=True)
    paired.option("checkpointLocation", str(tmp_path / "checkpoint")).start().awaitTermination()
    assert sorted(map(tuple, spark.table("paired").collect())) == [
        (1, "70", None, "10", replies[0][3], doc("b", "b")), (2, "70", "7", None, replies[1][3], doc("a")), (3, None, None, None, None, None)]
