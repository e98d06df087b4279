"""Nulls in any column, empty tables, repeated rows, ties, very long texts and clashing column names."""

import os

import pytest

import corpus_pipeline
from vidpulse.llm import boilerplate, decontamination, language, mixing, neighbours, repeats, secrets, similarity, tokens, toxicity

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score double, n_words long, node long, count long, copy int, spans string")
LONG = "eine sehr lange Zeile mit Worten " * 40_000
PASSAGE = " ".join(f"word{i}" for i in range(70))


@pytest.fixture(scope="module")
def odd_docs(spark):
    more = (0.5, 1, 2, 3, 4, "x")
    rows = [(1, PASSAGE, "en", "a", 1, *more), (2, PASSAGE, "en", "a", 1, *more), (2, PASSAGE, "en", "a", 1, *more),
            (3, None, None, None, None, None, None, None, None, None, None), (4, "", "en", "a", 0, *more),
            (5, " \n\t ", "de", None, 3, *more), (6, LONG, "de", "b", 9, *more), (7, "12 !! 34", "en", "b", 8, *more),
            (None, PASSAGE, "en", "b", 1, *more), (8, f"before {PASSAGE} after", "en", "c", 1, *more)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("q1", " ".join(f"word{i}" for i in range(5, 20))), ("q2", None), ("q3", ""), (None, "word60 word61"),
                                  ("q1", " ".join(f"word{i}" for i in range(5, 20)))], "item_id string, text string")


def operators(spark, docs, benchmark, folder):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    return {
        "toxicity": toxicity.score_toxicity(docs, toxicity.train(docs, labels)),
        "passages": decontamination.find_passages(docs, benchmark),
        "repeats": repeats.remove_repeats(docs),
        "mix": mixing.mix_sources(docs),
        "lines": boilerplate.drop_boilerplate(docs, docs["source"]),
        "tokens": tokens.count_tokens(docs, tokenizer),
        "language": language.predict_language(docs, language.train(docs)),
        "groups": similarity.similar_groups(docs),
        "secrets": secrets.scan_secrets(docs, folder),
    }


def test_each_row_has_a_result(spark, odd_docs, benchmark, tmp_path):
    found = {name: df.collect() for name, df in operators(spark, odd_docs, benchmark, f"{tmp_path}/ledger").items()}
    assert {name: len(rows) for name, rows in found.items()} == dict.fromkeys(found, 10)
    by_id = {name: {row["doc_id"]: row for row in rows} for name, rows in found.items()}
    assert by_id["passages"][1]["n_hit"] == 17 and by_id["passages"][1]["items"] == ["q1"]
    assert by_id["passages"][3]["n_words"] == by_id["passages"][4]["n_words"] == 0
    assert [by_id["repeats"][i]["n_removed"] for i in (1, 2, 3, 8)] == [0, 70, 0, 70]
    assert by_id["repeats"][8]["kept"] == "before after" and by_id["repeats"][None]["n_removed"] == 0
    assert [by_id["groups"][i]["component_id"] for i in (1, 2, 3, 4, 5, None)] == [1, 1, 3, 4, 5, None]
    assert {i for i, row in by_id["language"].items() if row["lang_pred"] == "und"} == {3, 4, 5, 7}
    assert by_id["tokens"][3]["n_tokens"] == 0 and by_id["tokens"][6]["n_tokens"] > 240_000
    assert all(0 <= row["score"] <= 1 for row in found["toxicity"])
    assert set(by_id["lines"][1].asDict()) == {*odd_docs.columns, "n_lines", "n_dropped"}


def test_empty_tables(spark, odd_docs, benchmark, tmp_path):
    for name, df in operators(spark, odd_docs.limit(0), benchmark.limit(0), f"{tmp_path}/ledger").items():
        assert df.count() == 0, name


@pytest.mark.parametrize("rows", [10, 0])
def test_stages_keep_the_columns(spark, odd_docs, benchmark, tmp_path, rows):
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_docs.limit(rows)
    for name, stage in corpus_pipeline.STAGES:
        df = stage(spark, docs, str(tmp_path))
        if name != "mix":
            assert df.columns == docs.columns, name
        df.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    # One of the copies of the passage stays, without what it has of the benchmark.
    texts = {row["text"] for row in docs.collect()}
    assert not rows or (any("word40" in text for text in texts) and not any("word5 word6" in text for text in texts))


def test_lines_that_a_site_repeats(spark):
    pages = spark.createDataFrame([(i, "site", f"Menu\nown line {i}\n\n  Menu ") for i in range(6)] + [(9, "other", "Menu\nsame")], "id int, host string, text string")
    found = {row["id"]: (row["text"], row["n_lines"], row["n_dropped"]) for row in boilerplate.drop_boilerplate(pages, pages["host"]).collect()}
    assert found == {**{i: (f"own line {i}\n", 3, 2) for i in range(6)}, 9: ("Menu\nsame", 2, 0)}


def test_ledger_scans_a_version_once(spark, tmp_path):
    # The key is made up for this test.
    docs = spark.createDataFrame([(1, "password = abcdefgh1"), (2, "password = abcdefgh1"), (3, "nothing")], "doc_id long, text string")
    ledger = f"{tmp_path}/ledger"
    first = secrets.scan_secrets(docs, ledger).collect()
    assert {row["doc_id"]: len(row["findings"]) for row in first} == {1: 1, 2: 1, 3: 0}
    assert spark.read.parquet(ledger).count() == 2
    more = docs.union(spark.createDataFrame([(4, "new")], docs.schema))
    assert secrets.scan_secrets(more, ledger).count() == 4
    assert spark.read.parquet(ledger).count() == 3


def test_neighbours_of_odd_vectors(spark):
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (4, None), (5, []), (6, [0.0, 0.0]),
               (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [None, 1.0]), (20, [0.0, 2.0]), (None, [1.0, 1.0]), (30, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(vectors, "id long, vector array<float>")
    found = {}
    for row in sorted(neighbours.nearest(df, df.where("id % 20 = 0"), 3).collect(), key=lambda row: (row["query_id"], row["rank"])):
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert found == {0: [(1, 1.0), (2, 1.0), (3, 0.5)], 20: [(3, 1.0), (0, 0.0), (1, 0.0)]}
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
