"""Counter-log, comment-log and seed parsing, with the reasons for rejects."""

from vidpulse.sources import logs
from vidpulse.schemas import LOG_LINES, WATCH_URLS


def lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], LOG_LINES)


def test_stat_lines_layout(spark):
    texts = [
        "1,2,3,4,5,6,7,8",
        "1,2,3,4,5,6,7,8,extra,fields",
        "1,2,3,4,5,6,7",
        "1,2,3,NaN,5,6,7,8",
        "1,2,3, 42,5,6,7,8",
        "1,2,3,12k,5,6,7,8",
        "1,2,3,1.5e3,5,6,7,8",
        "1,2,3,,5,6,7,8",
        "1,2,3,4,5,6,7,8\r",
        "1,2,3,4,5,6,7,8,\r",
        "",
        "-1,+2,3,4,5,6,7,9223372036854775807",
        "1,2,3,4,5,6,7,9223372036854775808",
        "1,2,3,４,5,6,7,8",
    ]
    parsed = logs.parse_stat_lines(lines(spark, texts))
    reasons = {r.line: r.reason for r in parsed.collect()}
    assert reasons["1,2,3,4,5,6,7,8"] is None
    assert reasons["1,2,3,4,5,6,7,8,extra,fields"] is None
    assert reasons["1,2,3,4,5,6,7"] == "fields"
    assert reasons[""] == "fields"
    for bad in ["1,2,3,NaN,5,6,7,8", "1,2,3, 42,5,6,7,8", "1,2,3,12k,5,6,7,8", "1,2,3,1.5e3,5,6,7,8",
                "1,2,3,,5,6,7,8", "1,2,3,4,5,6,7,8\r", "1,2,3,4,5,6,7,9223372036854775808", "1,2,3,４,5,6,7,8"]:
        assert reasons[bad] == "number", bad
    assert reasons["1,2,3,4,5,6,7,8,\r"] is None
    good = {tuple(r) for r in logs.stat_rows(parsed).collect()}
    assert (-1, 2, 3, 4, 5, 6, 7, 9223372036854775807) in good


def test_comment_lines_layout(spark):
    texts = ["1,2.5,a,b,99", "1,2.5,,99", "1,2.5,a,,99", "1,2.5,99", "x,2.5,a,99", "1,abc,a,99",
             "1,2.,a,99", "1,-2.5,a,99", "1,+2.5,a,99", "1,2.5,a,1.7e9", "1,7,\t spaced ,99"]
    parsed = logs.parse_comment_lines(lines(spark, texts)).collect()
    by_line = {r.line: r for r in parsed}
    assert by_line["1,2.5,a,b,99"].content == "a,b"
    assert by_line["1,2.5,,99"].content == ""
    assert by_line["1,2.5,a,,99"].content == "a,"
    assert by_line["1,7,\t spaced ,99"].content == "\t spaced "
    assert by_line["1,-2.5,a,99"].offset_s == -2.5
    assert by_line["1,2.5,99"].reason == "fields"
    for bad in ["x,2.5,a,99", "1,abc,a,99", "1,2.,a,99", "1,+2.5,a,99", "1,2.5,a,1.7e9"]:
        assert by_line[bad].reason == "number", bad


def test_seed_addresses(spark):
    urls = ["  https://example.com/video/av101?from=av999 ", "https://example.com/video/AV12",
            "\thttp://m.example.com/video/av0042\t", "   ", "", "# paused 11",
            "https://example.com/video/av99999999999999999999", "www.example.com/video/av7#reply1",
            "https://example.com/av/x/av55"]
    parsed = logs.parse_seeds(spark.createDataFrame([(u,) for u in urls], WATCH_URLS)).collect()
    got = {r.url: (r.video_id, r.reason) for r in parsed}
    assert got["https://example.com/video/av101?from=av999"] == (101, None)
    assert got["http://m.example.com/video/av0042"] == (42, None)
    assert got["www.example.com/video/av7#reply1"] == (7, None)
    assert got["https://example.com/av/x/av55"] == (55, None)
    assert got["https://example.com/video/AV12"] == (None, "no_id")
    assert got["# paused 11"] == (None, "no_id")
    assert got["https://example.com/video/av99999999999999999999"] == (None, "out_of_range")
    assert len(parsed) == 7


def test_quarantine_writes_both_sides_once(spark, tmp_path):
    parsed = logs.parse_stat_lines(lines(spark, ["1,2,3,4,5,6,7,8", "bad", "1,2,3,4,5,6,7,8"]))
    good, bad = logs.write_with_quarantine(parsed, str(tmp_path / "t"), list(logs.SNAPSHOT_COLUMNS))
    assert good.count() == 2
    assert [(r.line, r.reason) for r in bad.collect()] == [("bad", "fields")]


def test_strict_mode_stops_on_rejected_lines(spark, tmp_path):
    import pytest
    parsed = logs.parse_stat_lines(lines(spark, ["1,2,3,4,5,6,7,8", "1,2"]))
    with pytest.raises(logs.RejectedLines):
        logs.write_with_quarantine(parsed, str(tmp_path / "t"), list(logs.SNAPSHOT_COLUMNS), strict=True)
    good, _ = logs.write_with_quarantine(logs.parse_stat_lines(lines(spark, ["1,2,3,4,5,6,7,8"])),
                                         str(tmp_path / "u"), list(logs.SNAPSHOT_COLUMNS), strict=True)
    assert good.count() == 1


def test_seed_list_from_a_text_file(spark, tmp_path):
    path = tmp_path / "urls.txt"
    path.write_text(" https://example.com/video/av12\n\n\tAV9\nhttps://example.com/av34?x=av5\n", encoding="utf-8")
    parsed = logs.parse_seeds(logs.read_seed_file(spark, str(path)))
    assert sorted(r.video_id for r in logs.seeds(parsed).collect()) == [12, 34]
    assert [r.url for r in logs.rejected(parsed, ("url", "reason")).collect()] == ["AV9"]
