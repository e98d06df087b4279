"""Ingest jobs: rerunning adds nothing; serving tables keep what they promise.

The JSON and XML bodies are made up for the tests.
"""

from pyspark.sql import functions as F
from vidpulse.schemas import BULLET_RESPONSES, VIDEO_DIM, VIDEO_RESPONSES
from vidpulse.sources.tables import stream_parquet
from vidpulse.streaming import feeds as serving
from vidpulse.streaming import ingest as ingest_streams


def reply(aid, cid, title):
    return (f'{{"code":0,"data":{{"aid":{aid},"cid":{cid},"title":"{title}","ctime":1,"duration":100,'
            f'"owner":{{"name":"o"}},"stat":{{"view":5,"like":1}}}}}}')


def doc(*texts):
    return "<i>" + "".join(f'<d p="1.0,1,25,0,{100 + i},0,x,{i}">{t}</d>' for i, t in enumerate(texts)) + "</i>"


def inputs(spark):
    videos = spark.createDataFrame([(1, 7, 10, reply(7, 70, "first")), (2, 7, 20, reply(7, 70, "second")),
                                    (3, 8, 30, None)], VIDEO_RESPONSES)
    docs = spark.createDataFrame([(1, 70, doc("a", "b")), (2, 70, doc("a", "b", "c"))], BULLET_RESPONSES)
    dim = spark.createDataFrame([(9, "t", "o", 0, 10)], VIDEO_DIM)
    return videos, docs, dim


def test_stream_ingest_equals_batch_and_survives_restart(spark, tmp_path):
    videos, docs, dim = inputs(spark)
    src, store, ck = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ck")
    rows = videos.collect()
    for row in rows + rows[:1]:
        spark.createDataFrame([row], VIDEO_RESPONSES).coalesce(1).write.mode("append").parquet(src)
        ingest_streams.stream_response_ingest(stream_parquet(spark, src, VIDEO_RESPONSES), docs, dim, store, ck)
    snapshots = ingest_streams.read_snapshots(spark, store)
    assert sorted(r.ts_ms for r in snapshots.collect()) == [10, 20]
    comments = ingest_streams.read_store(spark, store + "/comments")
    assert sorted(r.content for r in comments.collect()) == ["a", "b", "c"]


def test_serving_table_keeps_only_latest_windows(spark, tmp_path):
    src, path, ck = str(tmp_path / "src"), str(tmp_path / "serving"), str(tmp_path / "ck")
    schema = "window_end_ms long, video_id long, total_views long, growth long"
    for start in (0, 8, 16):
        rows = [(w * 1000, v, w, 0) for w in range(start, start + 8) for v in (1, 2)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        serving.serve_latest_windows(stream, path, ck, ["window_end_ms", "video_id"], keep=10)
    current = serving.current_serving(spark, path)
    ends = sorted({r.window_end_ms for r in current.collect()})
    assert ends == [w * 1000 for w in range(14, 24)]
    assert current.count() == 20
    assert current.where(F.col("total_views") != F.col("window_end_ms") / 1000).count() == 0


def test_stream_ingest_judging_by_fingerprints_keeps_the_same_comments(spark, tmp_path):
    videos, docs, dim = inputs(spark)
    rows = videos.collect()
    results = {}
    for mode in (False, True):
        src = str(tmp_path / f"src{mode}")
        store, ck = str(tmp_path / f"store{mode}"), str(tmp_path / f"ck{mode}")
        for row in rows:
            spark.createDataFrame([row], VIDEO_RESPONSES).coalesce(1).write.mode("append").parquet(src)
            ingest_streams.stream_response_ingest(stream_parquet(spark, src, VIDEO_RESPONSES), docs, dim, store, ck,
                                                  seen_by_fingerprint=mode)
        comments = ingest_streams.read_store(spark, store + "/comments")
        results[mode] = sorted((r.fetch_id, r.idx, r.content) for r in comments.collect())
    assert results[True] == results[False] == [(1, 1, "a"), (1, 2, "b"), (2, 3, "c")]


def test_stream_ingest_with_bounded_copy_delay(spark, tmp_path):
    videos, docs, dim = inputs(spark)
    src, store, ck = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ck")
    rows = videos.collect()
    for row in rows + rows[:1]:
        spark.createDataFrame([row], VIDEO_RESPONSES).coalesce(1).write.mode("append").parquet(src)
        ingest_streams.stream_response_ingest(stream_parquet(spark, src, VIDEO_RESPONSES), docs, dim, store, ck,
                                              copies_within="1 hour")
    assert sorted(r.ts_ms for r in ingest_streams.read_snapshots(spark, store).collect()) == [10, 20]


def test_timeline_feed_serves_every_line_once_across_producer_batches_and_restarts(spark, tmp_path):
    from vidpulse.sources import feeds
    from vidpulse.streaming.runner import write_text_batch
    lines_dir, out, ck = str(tmp_path / "lines"), str(tmp_path / "serving"), str(tmp_path / "ck")
    batches = [["0.15,5,1,3,x,y", "0.15,5,1,3,x,y"], [",6,2,0,"], ["1.25,7,1,2,a,"]]
    for batch_id, texts in enumerate(batches):
        write_text_batch(spark.createDataFrame([(t,) for t in texts], "line string"), lines_dir, batch_id)
        serving.serve_results(spark, lines_dir, "timeline", out, ck)
        serving.serve_results(spark, lines_dir, "timeline", out, ck)
    served = spark.read.parquet(out)
    assert served.count() == 4
    expected = feeds.parse_timeline_lines(spark.createDataFrame([(t,) for b in batches for t in b], "line string"))
    cols = ["position", "posted_s", "video_id", "content_len", "content"]

    def key(row):
        return tuple((v is None, v) for v in row)
    assert sorted(served.select(*cols).collect(), key=key) == sorted(expected.collect(), key=key)


def test_timeline_feed_keeps_every_line_of_a_plain_folder(spark, tmp_path):
    lines_dir, out, ck = str(tmp_path / "lines"), str(tmp_path / "serving"), str(tmp_path / "ck")
    for text in ("0.15,5,1,3,x,y", ",6,2,0,"):
        spark.createDataFrame([(text,)], "line string").write.mode("append").text(lines_dir)
        serving.serve_results(spark, lines_dir, "timeline", out, ck)
    assert sorted(row["posted_s"] for row in spark.read.parquet(out).collect()) == [5, 6]
