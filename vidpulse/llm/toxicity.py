"""Score documents for toxicity by compression distance.

Two zstandard dictionaries are made from labelled text, one of toxic and one of
ordinary documents. As zstandard's own trainer does, they are put together from
segments that cover as many valuable substrings as they can. Here a substring is
worth its evidence for the class, so that text which both classes share takes no
room; some of that follows. The toxic dictionary starts with all of the ordinary
one: a compressor does not always find the longest match, so that any other
difference would count as toxic where ordinary text hides a longer match. A
document is cut into windows, and each is compressed under both. What the toxic
dictionary saves beyond a threshold, on average over the whole text, speaks for
toxicity. The threshold and the scale of the score are fitted on labelled
documents under dictionaries that were made without them.

Copies and near copies among the labelled documents count once: they would make
their common text look like a mark of their class.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import small, stored
from vidpulse.llm.words import mix, rolling, slices
from vidpulse.sources.tables import read_table

# Labelled documents to learn from, per class, chosen by a hash of their id.
DOCS_PER_CLASS = 10_000
# Bytes of the substrings that are weighed, and of those whose least hashes tell near copies.
GRAM, SHINGLE = 5, 32
# Bytes of a window, and from one window to the next: a word that one window cuts is whole in the other.
WINDOW, STEP = 64, 48
# Bytes of a word on either side of a substring that go into a dictionary with it, and the most bytes of a dictionary.
AROUND, DICTIONARY = 16, 1 << 16
# Words that most ordinary documents share, in both dictionaries.
COMMON = 400
# Times as frequent in one class as in the other that a substring must be to mark it: with
# many documents, chance and topics give evidence to text that hardly tells the classes apart.
RATIO = 3
# Saved bytes of a window to choose from, at which it begins to count.
SAVED = (3, 4, 5)
FOLDS = 4
# What toxic documents found weigh against false alarms where the threshold is set (the square of an F score's beta).
RECALL = 0.5
# Stands before each window and at the end of both dictionaries, so that every
# window is long enough for the compressor to look for matches.
_LEAD = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ[]{}"


def normal(text: str | None) -> bytes:
    """The text in lower case, with a blank around each word."""
    return f" {' '.join((text or '').lower().split())} ".encode("utf-8", "replace")


def _grams(data: bytes, width: int = GRAM) -> np.ndarray:
    return rolling(mix(np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)), width).view(np.int64)


def _sketch(data: bytes) -> list[int]:
    """Three numbers, of which near copies share at least one, almost always."""
    shingles = _grams(data, min(SHINGLE, len(data))).view(np.uint64)
    return [int(mix(shingles ^ np.uint64(seed)).view(np.int64).min()) for seed in (1, 2, 3)]


class Compressors:
    """Window lengths under the two dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes, common: bytes):
        # Without the toxic text its room is filled, so that matches in the ordinary text cost the same.
        size = len(ordinary) + len(common) + len(toxic) + len(_LEAD) + WINDOW
        settings = zstandard.ZstdCompressionParameters.from_level(
            1, source_size=WINDOW + len(_LEAD), dict_size=size, min_match=GRAM, strategy=zstandard.STRATEGY_GREEDY, search_log=4,
            window_log=max(13, size.bit_length()), hash_log=max(13, size.bit_length() + 1), chain_log=max(13, size.bit_length() + 1),
            write_content_size=False, write_dict_id=False)
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                b"".join([ordinary, common, own, _LEAD]), dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for own in (toxic, b"\x01" * len(toxic)))

    def distance(self, text: str | None) -> list[float]:
        """For each number in SAVED, the bytes that windows save from there on, per window."""
        data = normal(text)
        saved = np.array([len(self.ordinary(window)) - len(self.toxic(window))
                          for window in (_LEAD + data[i:i + WINDOW] for i in range(0, max(1, len(data) - WINDOW + STEP), STEP))])
        return [float(np.maximum(saved - least + 1, 0).mean()) for least in SAVED]


class Model:
    """The dictionaries, which distance counts, and the weights of the score; without both classes, a constant score."""

    def __init__(self, dictionaries: tuple[bytes, bytes, bytes] | None, choice: int, weights: np.ndarray):
        self.dictionaries, self.choice, self.weights = dictionaries, choice, weights

    def scorer(self) -> Callable[[str | None], float]:
        if self.dictionaries is None:
            return lambda text: float(self.weights[0])
        distance = Compressors(*self.dictionaries).distance
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * distance(text)[self.choice], -500, 500))))


def fit(distances: np.ndarray, toxic: np.ndarray, shares: np.ndarray) -> tuple[float, np.ndarray]:
    """The best F score on these rows, each standing for ``shares`` documents, and the logistic weights that put it at a score of 0.5."""
    order = np.argsort(-distances, kind="stable")
    x, y, n = distances[order], toxic[order], shares[order]
    caught = np.cumsum(y * n)
    score = (1 + RECALL) * caught / (np.cumsum(n) + RECALL * caught[-1])
    score[:-1][np.diff(x) == 0] = 0
    # A text that saves nothing is ordinary.
    score[x <= 0] = 0
    best = int(score.argmax())
    border = (x[best] + (x[best + 1] if best + 1 < len(x) else 0)) / 2
    # As steep as the classes lie apart.
    scale = 4 / max(1e-6, float(np.average(x[y > 0], weights=n[y > 0]) - np.average(x[y == 0], weights=n[y == 0])))
    return float(score[best]), np.array([-scale * max(border, 1e-6), scale])


def _distinct(sample: DataFrame) -> DataFrame:
    """The labelled documents without copies and near copies, each by its normal text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sketches = np.array([_sketch(normal(text)) for text in batch.column(1).to_pylist()], dtype=np.int64).reshape(-1, 3)
            yield pa.record_batch([batch.column(0), *map(pa.array, sketches.T.copy())], names=["_id", "a", "b", "c"])

    kind = sample.schema["_id"].dataType.simpleString()
    kept = sample.select("_id", "text").mapInArrow(sketch, f"_id {kind}, a long, b long, c long")
    for name in ("a", "b", "c"):
        kept = kept.groupBy(name).agg(F.min(F.struct("_id", *(x for x in ("a", "b", "c") if x != name))).alias("row")).select(name, "row.*")
    return stored(sample.join(small(stored(kept.select("_id").distinct(), "distinct")), "_id", "left_semi"), "labelled")


def _marks(sample: DataFrame) -> list[dict[int, float]]:
    """For each version, the substrings that mark a class, with their evidence: above 0 for toxic text.

    Version i is made without fold i, the last one from all documents. Evidence
    is a log-likelihood ratio, and must exceed what the best of that many
    substrings would reach by chance. A mark is also RATIO times as frequent in
    its class as in the other.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)
        for batch in slices(batches, 0):
            for text, *group in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found[tuple(group)].update(np.unique(_grams(normal(text))).tolist())
        for (toxic, fold), grams in found.items():
            n = len(grams)
            yield pa.record_batch([pa.array(list(grams), pa.int64()), pa.array([2 * fold + toxic] * n, pa.int32()), pa.array(list(grams.values()), pa.int64())],
                                  names=["gram", "part", "n"])

    parts = range(2 * FOLDS)
    sizes = {(row["fold"], row["toxic"]): row["count"] for row in sample.groupBy("fold", "toxic").count().collect()}
    counts = stored(sample.select("text", "toxic", "fold").mapInArrow(count, "gram long, part int, n long").groupBy("gram")
                    .agg(*(F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(f"n{part}") for part in parts)), "substrings")
    least = math.log(max(1, counts.count())) + 3
    columns = []
    for version in range(FOLDS + 1):
        folds = [fold for fold in range(FOLDS) if fold != version]
        here = [sum(F.col(f"n{2 * fold + toxic}") for fold in folds).cast("double") for toxic in (0, 1)]
        size = [float(sum(sizes.get((fold, toxic), 0) for fold in folds)) for toxic in (0, 1)]
        rate = (here[0] + here[1]) / sum(size)
        ratio = lambda n, of, rate: F.when((n > 0) & (of > 0), n * F.ln(F.try_divide(n, of * rate))).otherwise(0.0)
        evidence = sum(ratio(here[i], F.lit(size[i]), rate) + ratio(size[i] - here[i], F.lit(size[i]), 1 - rate) for i in (0, 1))
        # Half a document more in each class, so that a few documents prove no great ratio.
        often = [(here[i] + 0.5) * size[1 - i] for i in (0, 1)]
        columns.append(F.round(F.when(often[1] >= RATIO * often[0], evidence).when(often[0] >= RATIO * often[1], -evidence).otherwise(0.0), 6)
                       .alias(f"v{version}"))
    rows = counts.select("gram", *columns).where(F.greatest(*(F.abs(f"v{version}") for version in range(FOLDS + 1))) >= least).collect()
    return [{row["gram"]: row[f"v{version}"] for row in rows if abs(row[f"v{version}"]) >= least} for version in range(FOLDS + 1)]


def _dictionaries(sample: DataFrame, marks: list[dict[int, float]]) -> list[tuple[bytes, bytes, bytes]]:
    """For each version the toxic, the ordinary and the common text."""
    known = np.array(sorted(set().union(*marks)), dtype=np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in slices(batches, 0):
            for text, toxic, fold in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                data = normal(text)
                grams, segments = _grams(data), set()
                for at in np.flatnonzero(np.isin(grams, known)).tolist():
                    start = max(data.rfind(b" ", 0, at + GRAM // 2 + 1), at - AROUND, 0)
                    end = data.find(b" ", at + GRAM // 2 + 1, at + GRAM + AROUND)
                    segments.add((int(grams[at]), data[start:end + 1 if end >= 0 else at + GRAM + AROUND]))
                found.update((*segment, toxic, fold) for segment in segments)
        columns = zip(*((*key, n) for key, n in found.items()), strict=True) if found else [[]] * 5
        kinds = (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64())
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=["gram", "segment", "toxic", "fold", "n"])

    # Of the segments that hold a mark, the most frequent one of each version stands for it.
    counts = [F.sum(F.when(F.col("fold") != version, F.col("n")).otherwise(0)).alias(f"n{version}") for version in range(FOLDS + 1)]
    segments = (sample.select("text", "toxic", "fold").mapInArrow(cut, "gram long, segment binary, toxic int, fold int, n long")
                .groupBy("gram", "toxic", "segment").agg(*counts).groupBy("gram", "toxic")
                .agg(*(F.max(F.struct(F.col(f"n{version}").alias("n"), "segment")).alias(f"v{version}") for version in range(FOLDS + 1))).collect())
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")
    words = (sample.where("toxic = 0").select(word).where(F.length("word").between(1, AROUND)).groupBy("word").count()
             .orderBy(F.desc("count"), "word").limit(COMMON).collect())

    def cover(version: int, toxic: int) -> bytes:
        """Segments, the most frequent first, that hold marks which no earlier one holds; the first ones end up last, where matches cost least."""
        best = [row[f"v{version}"] for row in segments if row["toxic"] == toxic and (marks[version].get(row["gram"], 0) > 0) == bool(toxic)]
        counts = {bytes(row["segment"]): row["n"] for row in best if row["n"]}
        chosen, covered, size = [], set(), 0
        for segment, _ in sorted(counts.items(), key=lambda item: (-item[1], item[0])):
            new = {gram for gram in _grams(segment).tolist() if (marks[version].get(gram, 0) > 0) == bool(toxic) and gram in marks[version]} - covered
            if new and size + len(segment) <= DICTIONARY:
                chosen.append(segment)
                covered |= new
                size += len(segment)
        return b"".join(reversed(chosen))

    found = []
    for version in range(FOLDS + 1):
        toxic = cover(version, 1)
        common = b" ".join(row["word"].encode() for row in reversed(words) if b" %s " % row["word"].encode() not in toxic)
        found.append((toxic, cover(version, 0), b" %s " % common))
    return found


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1); rows without label teach nothing.

    Repeated labels of a document count once, as toxic if any says so.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    counted = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(counted) < 2:
        return Model(None, 0, np.array([float(max(counted, default=0))]))
    shares = [min(1.0, docs_per_class / counted[toxic]) for toxic in (0, 1)]
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    chosen = stored(labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000), "labels")
    fold = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(FOLDS)).cast("int")
    sample = _distinct(docs.select(F.col("doc_id").alias("_id"), "text").join(small(chosen), "_id").withColumn("fold", fold))
    if sample.select("toxic").distinct().count() < 2:
        return Model(None, 0, np.array([float(sample.where("toxic = 1").count() > 0)]))
    dictionaries = _dictionaries(sample, _marks(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = [Compressors(*dictionaries[fold]).distance for fold in range(FOLDS)]
        for batch in slices(batches, 0):
            found = [ways[fold](text) for text, fold in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.record_batch([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["distances", "toxic"])

    # In a fixed order, so that reruns give the same weights.
    rows = sorted(tuple(row) for row in sample.select("text", "toxic", "fold").mapInArrow(measure, "distances array<double>, toxic int").collect())
    distances, toxic = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    fits = [fit(distances[:, i], toxic.astype(float), 1 / np.array(shares)[toxic]) for i in range(len(SAVED))]
    best = max(range(len(fits)), key=lambda i: fits[i][0])
    return Model(dictionaries[FOLDS], best, fits[best][1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id and score (0 to 1) of the whole text; null counts as empty and is scored as such.

    Repeated rows each give a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), pa.array([scorer(text) for text in batch.column(1).to_pylist()], pa.float64())],
                                  names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out():
    """A fifth of the documents, by id, whose labels the model never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
