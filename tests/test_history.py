"""Reports on polls over time and on trends, over small hand-made tables."""

import datetime
import random

from vidpulse.operators import history, ordered, trends
from vidpulse.schemas import BULLET_COMMENTS, BULLET_RESPONSES, VIDEO_RESPONSES, VIEW_SNAPSHOTS

HOUR = 3_600_000
DAY = 24 * HOUR
POLLS = "fetch_id long, fetched_ms long, aid long, title string, owner string, created_s long, duration_s long, views long"


def test_row_before_in_a_group_that_spans_tasks(spark):
    dice = random.Random(2)
    rows = [(0 if i % 3 else i % 5, i, None if dice.random() < 0.4 else dice.randrange(100)) for i in range(3000)]
    dice.shuffle(rows)
    df = spark.createDataFrame(rows, "g long, at long, v long")
    found = {row["at"]: row["before"] for row in ordered.with_previous(df, ["v"], ["at"], ["g"], "before", known="v").collect()}
    last = {}
    for group, at, value in sorted(rows, key=lambda row: row[1]):
        assert (found[at] and tuple(found[at])) == last.get(group)
        if value is not None:
            last[group] = (at, value)
    assert len(found) == len(rows)


def test_versions_return_and_nulls_are_equal(spark):
    text = [("a", None), ("a", None), ("b", None), ("a", None), ("a", "x")]
    polls = [(i, 10 * i, 1, title, owner, 5, 6, 100 + i * i) for i, (title, owner) in enumerate(text)] + [(9, 0, None, "a", "b", 1, 1, 1), (10, 99, 1, "a", "x", 5, 6, None)]
    found = sorted((row[1], row["title"], row["owner"], *tuple(row)[-3:]) for row in history.description_versions(spark.createDataFrame(polls, POLLS)).collect())
    assert found == [(1, "a", None, 0, 20, 4), (2, "b", None, 20, 30, 5), (3, "a", None, 30, 40, 7), (4, "a", "x", 40, None, None)]


def document(fetch, comments, limit=2, cid=7):
    body = "".join(f'<d p="1,1,25,0,{posted},0,u,{posted}">{text}</d>' for posted, text in comments)
    return (fetch, cid, f"<i><maxlimit>{limit}</maxlimit>{body}</i>")


def test_missed_comments(spark):
    documents = [document(1, [(1, "a"), (2, "b")]), document(2, [(2, "b"), (3, "c")]), document(3, [(5, "e"), (6, "e")]), document(4, [(7, "f"), (7, "f")]),
                 document(5, [("x", "g"), ("y", "h")]), document(6, [], limit=0), (7, 7, None), document(8, [(1, "a"), (2, "b")], cid=8)]
    polls = [(i, 50, 100 * i, None) for i in range(1, 9)]
    found = history.missed_comments(spark.createDataFrame(polls + polls[:2], VIDEO_RESPONSES), spark.createDataFrame(documents + documents[:3], BULLET_RESPONSES))
    # The fourth holds one comment twice, so it is not full; the fifth names no posting times.
    assert sorted(map(tuple, found.collect())) == [(3, 2, 50, 3, 5), (5, 4, 50, 7, None)]


def test_viewing_hours_of_short_and_long_spans(spark):
    dice = random.Random(3)
    times = {1: [0, HOUR // 2, 3 * HOUR], 2: [5, 5 + 40 * DAY], 3: sorted(dice.sample(range(9 * DAY), 20)), 4: [7]}
    rows = [(video, dice.randrange(1000), at) for video, some in times.items() for at in some]
    expected = {}
    for video, some in times.items():
        views = {at: value for v, value, at in rows if v == video}
        for start, end in zip(some, some[1:], strict=False):
            for hour in range((start + 8 * HOUR) // HOUR, (end + 8 * HOUR - 1) // HOUR + 1):
                part = min(end + 8 * HOUR, (hour + 1) * HOUR) - max(start + 8 * HOUR, hour * HOUR)
                moment = datetime.datetime(1970, 1, 1) + datetime.timedelta(hours=hour)
                key = ("weekend" if moment.weekday() > 4 else "workday", f"{moment.hour:02}:00")
                expected[key] = expected.get(key, 0) + (views[end] - views[start]) * part / (end - start)
    df = spark.createDataFrame([(v, None, None, n, None, None, None, at) for v, n, at in [*rows, *rows, (1, None, 9)]], VIEW_SNAPSHOTS)
    found = {(row[0], row[1]): row[2] for row in trends.viewing_hours(df).collect()}
    assert found.keys() == expected.keys() and all(abs(found[key] - expected[key]) < 1e-6 for key in found)


def test_weekly_trends(spark):
    monday = 4 * 86_400 - 8 * 3600
    rows = [(1, 0.0, "a", monday), (2, 0.0, "a", monday), (1, 0.0, "b", monday), (1, 0.0, "b", monday), (3, 0.0, "A", monday), (3, 0.0, "", monday), (9, 0.0, "a", monday - 1)]
    found = sorted(map(tuple, trends.weekly_comment_trends(spark.createDataFrame(rows, BULLET_COMMENTS), 2).collect()))
    week = datetime.date(1970, 1, 5)
    assert found == [(week - datetime.timedelta(7), 1, "a", 1, 1, monday - 1, 9), (week, 1, "a", 2, 2, monday - 1, 9), (week, 2, "b", 1, 2, monday, 1)]
