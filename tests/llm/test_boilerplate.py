"""Visible lines of pages and the lines that sites repeat, against plain Python."""

import re
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from vidpulse.llm import boilerplate

BLOCKS = "p|div|li|ul|ol|h[1-6]|br|tr|td|th|table|nav|header|footer|article|section|title|head|body|html"


def plain_lines(page):
    page = re.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ", page)
    page = re.sub(rf"(?i)</?(?:{BLOCKS})\b[^>]*>", "\n", re.sub(r"\s+", " ", page))
    return [line.strip(" ") for line in re.sub("<[^>]*>", "", page).split("\n") if line.strip(" ")]


def test_page_text(spark, odd):
    pages = {row["page_id"]: (re.match(r"https?://([^/:?#]+)", row["url"] or ""), row["html"]) for row in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    lines = {name: plain_lines(html) if html is not None else None for name, (_, html) in pages.items()}
    sites, counts = Counter(), defaultdict(Counter)
    for name, (host, _) in pages.items():
        host = host[1].lower() if host else ""
        sites[host] += 1
        counts[host].update({" ".join(line.split(" ")) for line in lines[name] or []})
    expected = {}
    for name, (host, _) in pages.items():
        host = host[1].lower() if host else ""
        common = {line for line, n in counts[host].items() if n >= boilerplate.MIN_PAGES and n > boilerplate.RATIO * sites[host]}
        expected[name] = None if lines[name] is None else [line for line in lines[name] if line not in common]
    found = {row["page_id"]: row["text"] for row in boilerplate.page_text(spark, odd).collect()}
    assert {name: None if text is None else [line for line in text.split("\n") if line] for name, text in found.items()} == expected


def test_time_grows_with_the_page(spark):
    pages = [" " * 1_000_000 + "x", "<!--" * 200_000, "<" * 500_000, "<p> " * 200_000, "<script>" * 100_000]
    df = spark.createDataFrame([(page,) for page in pages], "html string").select(boilerplate.visible_lines(F.col("html")).alias("text"))
    df.collect()
    start = time.monotonic()
    assert [row["text"] for row in df.collect()] == ["x", "", "<" * 500_000, "", ""]
    assert time.monotonic() - start < 5
