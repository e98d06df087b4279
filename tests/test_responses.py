"""Stored responses: parsing, poll pairing, comment counts, new comments and first-seen metadata.

All JSON and XML bodies here are made up for the tests.
"""

from pyspark.sql import functions as F


def reply(aid, cid=None, title="t", views=1, code=0):
    cid_part = f',"cid":{cid}' if cid is not None else ""
    return (f'{{"code":{code},"data":{{"aid":{aid}{cid_part},"title":"{title}","ctime":5,"duration":100,'
            f'"owner":{{"name":"o"}},"stat":{{"view":{views},"like":2}}}}}}')


def doc(*elements):
    return "<i><maxlimit>8</maxlimit>" + "".join(f'<d p="{p}">{t}</d>' for p, t in elements) + "</i>"


A = ("1.5,1,25,0,1000,0,ab,1", "A")
B = ("2.5,1,25,0,1001,0,ab,2", "B")


def test_first_poll_is_exact_for_any_64_bit_time(spark):
    from vidpulse.operators.dedup import first_polls
    polls = [("a", 2**62 + 5, 1), ("a", 2**62, 9), ("b", -2**63, 7), ("b", -2**63, 3), ("c", -2**62, 1), ("c", -2**62 - 5, 2)]
    df = spark.createDataFrame(polls, "content string, fetched_ms long, fetch_id long")
    assert {r.content: r.first_fetch_id for r in first_polls(df, ["content"]).collect()} == {"a": 9, "b": 3, "c": 2}
