"""Drop lines that a site repeats on many of its pages.

Pages are grouped by host. A line is boilerplate where the pages that hold it,
divided by all pages of the host, exceed RATIO and are at least MIN_PAGES.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import small, stored
from vidpulse.sources.tables import read_table

RATIO = 0.1
MIN_PAGES = 5


# ASCII white space but line feeds.
_BLANKS = r"[ \t\x0B\f\r]+"


def drop_boilerplate(pages: DataFrame, host: Column, ratio: float = RATIO, min_pages: int = MIN_PAGES, group: Column | None = None) -> DataFrame:
    """``pages`` with the lines of ``text`` that are no boilerplate, and the numbers n_lines and n_dropped.

    Lines are compared without outer and repeated white space; blank lines
    always stay. A null text stays null and has no lines. Pages without a host
    are one site. Repeated rows count as pages of their own, unless ``group``
    is given: pages of a host with the same group then count as one page.
    """
    columns = [name for name in pages.columns if name not in ("n_lines", "n_dropped")]
    # A hash for each line, null for blank ones.
    plain = F.split(F.regexp_replace("text", _BLANKS, " "), "\n")
    keys = F.transform(plain, lambda line: F.when(~line.isin("", " "), F.xxhash64(F.trim(line))))
    pages = pages.withColumns({"_host": F.coalesce(host, F.lit("")), "_group": F.lit(None) if group is None else group, "_keys": keys})
    found = pages.select("_host", "_group", F.explode(F.array_distinct(F.array_compact("_keys"))).alias("line"))
    counted = pages.select("_host", "_group")
    if group is not None:
        found, counted = found.distinct(), counted.distinct()
    found = found.groupBy("_host", "line").count()
    totals = stored(counted.groupBy("_host").agg(F.count("*").alias("pages")), "hosts")
    common = (found.where(F.col("count") >= min_pages).join(small(totals), "_host").where(F.col("count") > ratio * F.col("pages"))
              .groupBy(F.col("_host").alias("_site")).agg(F.collect_set("line").alias("_common")))
    rows = pages.join(small(stored(common, "boilerplate"), "_common"), F.col("_host") == F.col("_site"), "left")
    dropped = lambda key: F.coalesce(F.array_contains("_common", key), F.lit(False))
    lines = F.filter(F.split("text", "\n"), lambda line, i: ~dropped(F.get("_keys", i)))
    kept = F.when(F.arrays_overlap("_common", F.array_compact("_keys")), F.array_join(lines, "\n")).otherwise(F.col("text"))
    counts = rows.withColumns({
        "n_lines": F.coalesce(F.size(F.array_compact("_keys")), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(F.size(F.filter("_keys", dropped)), F.lit(0)).cast("long")})
    return counts.withColumn("text", kept).select(*columns, "n_lines", "n_dropped")


def visible_lines(html: Column) -> Column:
    """The text of a page, a line for each block element, without tags, scripts and styles.

    Every pattern passes a page once: white space is collapsed first, and what
    is never closed ends with the page.
    """
    text = F.regexp_replace(F.regexp_replace(html, r"\s+", " "), r"(?i)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1 ?>|\z)", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|tr|td|th|table|nav|header|footer|article|section|title|head|body|html)\b[^<>]*>", "\n")
    text = F.regexp_replace(F.regexp_replace(text, r"<[^<>]*>", ""), r" *+\n[ \n]*+", "\n")
    return F.trim(text, F.lit(" \n"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each page without the lines that its site repeats.

    Null pages have a null text, and pages without an address count as one site.
    """
    pages = read_table(spark, tables_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    # Written once, so that tags are read once.
    texts = stored(pages.select("page_id", host.alias("host"), visible_lines(F.col("html")).alias("text")), "page-texts")
    return drop_boilerplate(texts, F.col("host"))
