"""Clean a corpus and mix it for training, in stages that each read what the one before has written.

Run all stages with :func:`run`, or one at a time from STAGES. A stage takes
the session, its documents and the folder of tables (for the benchmark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import boilerplate, decontamination, language, mixing, similarity
from vidpulse.llm.tables import small, stored
from vidpulse.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
# Words of a shingle, and the least similarity of near copies.
NEAR = {"width": 5, "percent": 80}


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the length column, if there is one, in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear.

    Where no document has a language to learn from, all with letters stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The documents' own columns stay apart from those that the prediction adds.
    predicted = language.predict_language(docs.select("text", F.struct("*").alias("_document")), model)
    return predicted.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("_document.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that a source repeats in many of its documents, and documents that consist of these.

    Near copies count as one document, so that none loses lines only because
    its copies repeat them. Documents without doc_id are told apart by text.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    texts = docs.select(key.alias("doc_id"), "text", F.col("doc_id").isNull().alias("unnamed"))
    texts = texts.where("not unnamed").union(texts.where("unnamed").dropDuplicates(["doc_id"]))
    copies = stored(similarity.similar_groups(texts, **NEAR).where("component_id < doc_id")
                    .select(F.col("doc_id").alias("_copy"), F.col("component_id").alias("_first")).distinct(), "copies")
    grouped = (docs.select("text", key.alias("_key"), "source", F.struct(*docs.drop("text").columns).alias("_document"))
               .join(small(copies), F.col("_key") == F.col("_copy"), "left"))
    cleaned = boilerplate.drop_boilerplate(grouped, F.col("source"), group=F.coalesce("_first", "_key"))
    return _measured(cleaned.where("n_dropped < n_lines or n_lines = 0").select("text", "_document.*").select(*docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity.keep_one_of_each_group(docs, **NEAR)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents."""
    return _measured(decontamination.remove_passages(docs, read_table(spark, tables_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source to its target weight, some more than once."""
    return _measured(mixing.mixed_documents(docs))


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
