"""Properties over generated and stored inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidpulse.operators import comments as ops
from vidpulse.operators.windows import window_metrics
from vidpulse.schemas import BULLET_COMMENTS
from vidpulse.sources import feeds, logs
from vidpulse.sources.tables import read_table

# Content may hold anything a comment holds except line breaks, which end a log line.
content = st.text(alphabet=st.characters(blacklist_characters="\n\r", blacklist_categories=("Cs",)), max_size=30)
offsets = st.floats(min_value=0, max_value=1e8, allow_nan=False, allow_infinity=False)
rows = st.lists(st.tuples(st.integers(0, 2**63 - 1), offsets, content, st.integers(-2**63, 2**63 - 1)),
                min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_comment_lines_read_back_exactly(spark, tmp_path_factory, data):
    df = spark.createDataFrame(data, BULLET_COMMENTS)
    path = str(tmp_path_factory.mktemp("lines"))
    feeds.append_lines(feeds.comment_lines(df), path)
    back = logs.comment_rows(logs.parse_comment_lines(feeds.read_lines(spark, path)))
    assert sorted(back.collect()) == sorted(df.collect())


def test_hourly_counts_sum_to_input(spark, sf001):
    comments = read_table(spark, sf001, "bullet_comments")
    total = ops.hourly_profile(comments).agg(F.sum("n_comments")).collect()[0][0]
    assert total == comments.count()


def test_ratios_lie_between_zero_and_one(spark, sf001):
    metrics = window_metrics(read_table(spark, sf001, "view_snapshots").where("views >= 0"))
    out = metrics.where((F.col("growth_ratio") < 0) | (F.col("growth_ratio") > 1)).count()
    assert out == 0
