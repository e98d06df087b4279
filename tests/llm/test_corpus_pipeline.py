"""What the stages of the corpus pipeline keep."""

import pytest

import corpus_pipeline
from vidpulse.llm import mixing

# All texts here are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string"


def article(name, n=12):
    return [" ".join(f"{name}{line}x{word}" for word in range(10)) for line in range(n)]


@pytest.mark.parametrize("named", [True, False])
def test_copies_are_no_boilerplate(spark, named):
    whole = article("copy")
    copies = ["\n".join(whole)] * 6 + ["\n".join([*whole, f"ending {i}"]) for i in range(6)]
    others = ["\n".join(["Subscribe to our letter", *article(f"own{i}z", 3)]) for i in range(12)]
    rows = [(i if named or i >= len(copies) else None, text, "en", "a") for i, text in enumerate(copies + others)]
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = corpus_pipeline.without_boilerplate(spark, docs, "")
    texts = sorted(row["text"] for row in cleaned.collect())
    assert texts == sorted(copies + [text.split("\n", 1)[1] for text in others])
    if named:
        kept = corpus_pipeline.without_near_copies(spark, cleaned.localCheckpoint(), "").collect()
        assert [row["text"] for row in kept if row["doc_id"] < len(copies)] == copies[:1]


def test_documents_without_any_language_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a"), (2, "几个字", None, "a"), (3, "12 !!", None, "a"), (4, None, None, "a")], SCHEMA)
    assert {row["doc_id"] for row in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_stages_keep_the_values_of_other_columns(spark, tmp_path):
    """Columns named like those that a stage adds for itself keep their values."""
    rows = [(i, f"a quiet river runs past house number {i}\nand nobody counts the boats of day {i * 7}", "en", "a", 7.5, "mine", 99, 98) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, lang_pred string, n_lines long, n_dropped long")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_boilerplate):
        kept = stage(spark, docs, str(tmp_path)).collect()
        assert sorted(map(tuple, kept)) == sorted(rows)


def test_mix_tells_rows_apart_that_share_an_id(spark):
    rows = [(1, "one " * 100, "a"), (1, "two " * 300, "a"), (None, "three " * 200, "a"), (None, "four " * 50, "a"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = {}
    for row in mixing.mixed_documents(docs, share=1.5).collect():
        words[row["text"].split()[0]] = words.get(row["text"].split()[0], 0) + len(row["text"].split())
    assert abs(sum(words.values()) - 1.5 * 650) <= 2 * mixing.BLOCK and all(words[name] <= 2 * n for name, n in (("one", 100), ("two", 300), ("three", 200), ("four", 50)) if name in words)
    assert len(words) >= 3
