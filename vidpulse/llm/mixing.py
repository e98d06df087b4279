"""Mix sources to target weights by Sainte-Lague apportionment.

Tokens here are words. Every source is split into shards of bounded size, so
that a large source is spread over many tasks, and every shard into blocks of
BLOCK words. Blocks are allocated to sources, then within a source to its
shards, each time to the highest quotient of weight / (2 * seats + 1). A shard
gives the blocks that come first in an order of its documents that the seed
fixes, all of them again where the quota exceeds the shard. At most one
document per shard is cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import small, stored
from vidpulse.llm.words import SPACED, hash_words, slices
from vidpulse.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2
BLOCK = 32
# Words of a shard, more where there would be over MAX_SHARDS of them.
SHARD = 100_000
MAX_SHARDS = 100_000
MAX_SOURCES = 100_000


def targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> list[float]:
    """Words wanted of each source: ``share`` of all by weight (repeating), none above ``most`` times its size.

    What a source can't give is shared anew among the others by weight.
    """
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], dtype=float)
    size, wanted = np.array(sizes, dtype=float), np.zeros(len(sizes))
    full, left = size == 0, share * sum(sizes)
    while not full.all():
        wanted[~full] = left * weight[~full] / weight[~full].sum()
        over = ~full & (wanted > most * size)
        if not over.any():
            break
        wanted[over] = most * size[over]
        left -= wanted[over].sum()
        full |= over
    return wanted.tolist()


def apportion(weights: Sequence[float], seats: int, limits: Sequence[int]) -> list[int]:
    """Seats by highest quotients weight / (2 * seats + 1), none above its limit; ties go to the first."""
    weight, limit = np.array(weights, dtype=float), np.array(limits, dtype=np.int64)
    limit[weight <= 0] = 0
    seats = min(seats, int(limit.sum()))
    # Every quotient above a common bound wins a seat: find a bound that leaves few to the heap.
    low, high, got = 0.0, 2 * float(weight.max(initial=0)) + 1, np.zeros(len(weight), dtype=np.int64)
    for _ in range(60):
        middle = (low + high) / 2
        won = np.floor(np.minimum(limit, (weight / middle + 1) / 2)).astype(np.int64)
        if won.sum() <= seats:
            high, got = middle, won
        else:
            low = middle
    heap = [(-weight[i] / (2 * got[i] + 1), i) for i in range(len(weight)) if got[i] < limit[i]]
    heapq.heapify(heap)
    for _ in range(seats - int(got.sum())):
        _, i = heapq.heappop(heap)
        got[i] += 1
        if got[i] < limit[i]:
            heapq.heappush(heap, (-weight[i] / (2 * got[i] + 1), i))
    return got.tolist()


def _quotas(shards: list[tuple[int, int, int]], wanted: list[float]) -> list[tuple[int, int, int, int]]:
    """(source number, shard, whole passes, words of a further pass) of each shard (source number, shard, size)."""
    blocks = [-(-size // BLOCK) for _, _, size in shards]
    own: list[list[int]] = [[] for _ in wanted]
    for at, (source, _, _) in enumerate(shards):
        own[source].append(at)
    given = apportion(wanted, round(sum(wanted) / BLOCK), [MOST * sum(blocks[at] for at in mine) for mine in own])
    found = []
    for mine, seats in zip(own, given, strict=True):
        for at, quota in zip(mine, apportion([shards[at][2] for at in mine], seats, [MOST * blocks[at] for at in mine]), strict=True):
            passes, rest = divmod(quota, max(1, blocks[at]))
            found.append((shards[at][0], shards[at][1], passes, rest * BLOCK))
    return found


def _key() -> Column:
    return F.xxhash64("doc_id", F.lit(0), "source", F.lit(0), "text")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = 17) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target (of its source), passes, part and key.

    The mix takes the whole document ``passes`` times, then its first ``part``
    words. Sources take the weights in order of their names' code points; null
    is a source, the last. Null and blank texts have size 0 and give nothing.
    Repeated rows count as separate documents. ``key`` is a hash of id, source
    and text that tells rows apart. Up to MAX_SOURCES sources.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), _key().alias("key")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    totals = sorted(((row["source"], row["size"]) for row in totals), key=lambda row: (row[0] is None, row[0] or ""))
    per_shard = max(SHARD, sum(n for _, n in totals) // MAX_SHARDS)
    wanted = targets([n for _, n in totals], weights, share)
    sources = spark.createDataFrame([(name, i, n, x, 1 + n // per_shard) for i, ((name, n), x) in enumerate(zip(totals, wanted, strict=True))],
                                    "_name string, number int, source_size long, target double, shards long")
    dealt = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
             .withColumn("place", F.when(F.col("doc_id").isNull(), F.col("key")).otherwise(F.xxhash64("doc_id", F.lit(seed))))
             .withColumn("shard", F.pmod(F.xxhash64("place"), "shards")))
    shards = [tuple(row) for row in dealt.groupBy("number", "shard").agg(F.sum("size")).orderBy("number", "shard").collect()]
    quotas = spark.createDataFrame(_quotas(shards, wanted), "number int, shard long, passes long, words long")
    before = F.coalesce(F.sum("size").over(Window.partitionBy("number", "shard").orderBy("place", "doc_id", "key")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") - F.col("before")))
    return (dealt.withColumn("before", before).join(F.broadcast(quotas), ["number", "shard"])
            .select("doc_id", "source", "size", "source_size", "target", "passes", part.alias("part"), "key"))


def _first_words(text: bytes, n: int) -> str:
    return text[:hash_words(text, SPACED)[2][n - 1]].decode()


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = 17) -> DataFrame:
    """The mix itself: a row for each time a document is taken, cut to the part that is, all columns kept.

    ``copy`` numbers the rows of a document from 1. Rows that share a doc_id, or
    have none, each get their own share; rows that are equal get that of one of them.
    """
    taken = mix_sources(docs, weights, share, seed).where("passes > 0 or part > 0")
    taken = stored(taken.select(F.col("key").alias("_id"), "passes", F.when(F.col("part") < F.col("size"), F.col("part")).otherwise(0).alias("_cut"),
                                (F.col("part") > 0).cast("long").alias("_more")).dropDuplicates(["_id"]), "taken")
    rows = docs.drop("copy").join(small(taken), _key() == F.col("_id"))
    copies = F.explode(F.sequence(F.lit(1), (F.col("passes") + F.col("_more")).cast("int")))
    rows = rows.select(*[F.col(name) for name in docs.drop("copy").columns], copies.alias("copy"),
                       F.when((F.col("_more") == 1) & (F.col("_cut") > 0), F.struct((F.col("passes") + 1).alias("copy"), F.col("_cut").alias("words"))).alias("_cut"))
    at, cut_at = rows.columns.index("text"), rows.columns.index("_cut")
    schema = rows.drop("_cut").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            texts = batch.column(at).to_pylist()
            for i, (last, copy) in enumerate(zip(batch.column(cut_at).to_pylist(), batch.column(cut_at - 1).to_pylist(), strict=True)):
                if last and last["copy"] == copy:
                    texts[i] = _first_words(texts[i].encode(), last["words"])
            columns = batch.columns[:cut_at]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.record_batch(columns, names=batch.schema.names[:cut_at])

    return rows.mapInArrow(cut, schema)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 takes of each document; no document more than twice."""
    taken = (F.col("passes") * F.col("size") + F.col("part")).alias("taken")
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", taken)
