"""Identify the language of documents with multinomial naive Bayes over hashed character n-grams.

Counts of n-grams per language are summed on the cluster from labelled
documents; the matrix of log-probabilities (languages x BUCKETS) is broadcast,
and documents are scored in batches with numpy on their whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.llm.words import mix, slices
from vidpulse.sources.tables import read_table

BUCKETS = 1 << 14
LENGTHS = (1, 2, 3)
# Labelled documents to learn from, per language, chosen by a hash of their id.
DOCS_PER_LANGUAGE = 20_000
MAX_LANGUAGES = 1_000
UNKNOWN = "und"
SLICE = 1 << 17
_PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
_FACTORS = mix(np.arange(1, max(LENGTHS) + 1, dtype=np.uint64)) | np.uint64(1)


def buckets(text: str) -> np.ndarray:
    """Bucket numbers of all n-grams of a text, in lower case."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    found, grams = [], np.zeros(len(points), dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        if len(points) < n:
            break
        grams = grams[:len(points) - n + 1] + points[n - 1:] * _FACTORS[n - 1]
        if n in LENGTHS:
            found.append((mix(grams) >> np.uint64(50)).astype(np.int64))
    return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def _slices(text: str) -> Iterator[str]:
    """A very long text in parts that overlap by less than an n-gram."""
    yield from (text[i:i + SLICE] for i in range(0, len(text), SLICE))


class Model:
    """Log-probabilities of the buckets for each language, and of the languages."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.weights = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32).T.copy()
        self.prior = np.log(documents / max(1, documents.sum()))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        scores = self.prior.copy()
        for part in _slices(text):
            scores += np.take(self.weights, buckets(part), axis=0).sum(axis=0, dtype=np.float64)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Learn from ``text`` and ``lang``; rows where either is null teach nothing.

    About ``docs_per_language`` documents of each language are used, all if
    there are fewer; their whole texts count.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, BUCKETS)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in slices(batches, 0):
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                total = totals.setdefault(lang.as_py(), np.zeros(BUCKETS, dtype=np.int64))
                for part in _slices(text.as_py()):
                    total += np.bincount(buckets(part), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])],
                                  names=["lang", "bucket", "n"])

    rows = (chosen.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), BUCKETS))
    counts[[languages.index(x) for x in rows["lang"]], rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"]
    return Model(languages, counts, np.array([sizes[lang] for lang in languages], dtype=float))


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` (0 to 1) in place of earlier columns of these names."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            found = [sent.value.predict(text.as_py()) for text in batch.column(at)]
            yield pa.record_batch([*batch.columns, pa.array([x for x, _ in found], pa.string()),
                                   pa.array([x for _, x in found], pa.float64())],
                                  names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, *_PREDICTION.fields]))


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, by id, that the model never learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = predict_language(docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
