"""Terms of any script, and toxic words beyond the most frequent ones."""

import os
import random

import pytest
from pyspark.sql import functions as F

from vidpulse.llm import toxicity, words


@pytest.mark.parametrize("one, other, n", [
    ("international", "internationale", 1), ("привет", "природа", 1), ("我们今天去公园", "我们今天去公司", 6),
    ("ฉันไปตลาด", "ฉันไปตลาก", 6), ("well 👍👎", "well 👍👍", 2), ("好", "坏", 1)])
def test_every_character_counts(one, other, n):
    first, second = words.hash_terms(one), words.hash_terms(other)
    assert len(first) == len(second) == n and first[-1] != second[-1]


def test_terms_do_not_depend_on_their_place():
    alone = words.hash_terms("Straße")
    assert words.hash_terms("¿Die STRASSE, straße!").tolist()[-1:] == alone.tolist()
    assert len(words.hash_terms("")) == len(words.hash_terms(" ,。!")) == 0


def test_all_toxic_words_with_evidence_count(spark):
    # Words and labels are made up for the test: each of 150 toxic words stands in 20 documents.
    chance = random.Random(5)
    plain = [f"plain{i}" for i in range(400)]
    toxic = [f"toxic{i}" for i in range(150)]

    def text(*own):
        found = [*chance.sample(plain, 20), *own]
        chance.shuffle(found)
        return " ".join(found)

    rows = [(i, text(*(toxic[(5 * i + k) % 150] for k in range(5))), "en", 1) for i in range(600)]
    rows += [(i, text(), "en", 0) for i in range(600, 1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    new = [(i, text(*(toxic[(i + 31 * k) % 150] for k in range(5)))) for i in range(150)] + [(i, text()) for i in range(150, 300)]
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(
        spark.createDataFrame(new, "doc_id long, text string"), toxicity.train(docs, docs.select("doc_id", "toxic"))).collect()}
    assert sum(scores[i] >= 0.5 for i in range(150)) >= 140
    assert sum(scores[i] >= 0.5 for i in range(150, 300)) <= 10


def test_repeated_documents_teach_nothing_new(spark):
    """Labelled documents that stand five times in the corpus, under ids of their own, do not spoil the score."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    known = labels.where(~toxicity.held_out())
    copy = F.explode(F.sequence(F.lit(0), F.lit(4))).alias("copy")
    again = (F.col("doc_id") * 5 + F.col("copy")).alias("doc_id")
    model = toxicity.train(docs.select("doc_id", "text", copy).select(again, "text"), known.select("doc_id", "toxic", copy).select(again, "toxic"))
    assert all(len(text) > 100 for text in (model.dictionaries[0], model.dictionaries[1] + model.dictionaries[2]))
    rows = toxicity.score_toxicity(docs, model).join(labels.where(toxicity.held_out()), "doc_id").collect()
    toxic, other = ([row["score"] for row in rows if row["toxic"] == kind] for kind in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in toxic for b in other) >= 0.9 * len(toxic) * len(other)


def test_ordinary_text_hides_no_longer_match():
    # Junk behind common words, made up for the test: a compressor finds the junk first, and the common words no more in full.
    common = b" there and then from here with another "
    junk = b" " + b"  ".join(word + mark * 3 for word in (b"there and", b"then from", b"here with", b"anoth") for mark in (b"*", b"&", b"%", b"$", b"#") * 4)
    compressors = toxicity.Compressors(b" nasty  horrid ", junk, common)
    assert compressors.distance("there and then from here with another " * 20) == [0, 0, 0]
    assert compressors.distance("nasty horrid")[0] > 0


def test_words_that_hardly_tell_the_classes_apart_mark_none(spark):
    # Words and labels are made up for the test: "somewhat" stands in 60% of toxic documents and 40% of the others.
    chance = random.Random(7)
    rows = []
    for i in range(2000):
        found = chance.sample([f"plain{k}" for k in range(400)], 20) + ["somewhat"] * (chance.random() < (0.6 if i % 2 else 0.4))
        rows.append((i, " ".join([*found, "horrid"] if i % 2 else found), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    toxic = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).dictionaries[0]
    assert b"horrid" in toxic and b"somewhat" not in toxic
