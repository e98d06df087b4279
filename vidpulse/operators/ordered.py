"""Running values over ordered rows of any number, without one task that holds them all.

Rows are dealt to parts by ranges of their order, so that a large group, or the
whole table, spans many tasks. Each part is worked out on its own and then
offset by what the parts before it came to, a table with a row for each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.session import scratch_dir
from vidpulse.sources.store import write_parquet


def _parts(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` dealt by ranges of ``order`` and sorted in each, with the number of the part."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())


def numbered(df: DataFrame, group: str, order: list[str], name: str = "position") -> DataFrame:
    """``df`` with each row's place in its group, from 0, by ``order`` (nulls first).

    Groups must not be null. Rows that are equal in ``order`` get places in any
    order. The rows are written once to the shared folder.
    """
    rows = _parts(df, [group, *order])
    at = rows.columns.index(group)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(at)
            starts = np.r_[0, np.flatnonzero(pc.not_equal(groups[1:], groups[:-1]).to_numpy(zero_copy_only=False)) + 1]
            sizes = np.diff(np.r_[starts, len(groups)])
            places = np.arange(len(groups)) - np.repeat(starts, sizes)
            if groups[0].as_py() == last:
                places[:sizes[0]] += count
            last, count = groups[-1].as_py(), int(places[-1]) + 1
            yield pa.record_batch([*batch.columns, pa.array(places)], names=[*batch.schema.names, "_place"])

    schema = T.StructType([*rows.schema.fields, T.StructField("_place", T.LongType())])
    stored = write_parquet(rows.mapInArrow(number, schema), scratch_dir(df.sparkSession, "numbered"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a part can have begun in an earlier one: no more rows than parts.
    before = (stored.groupBy(group, "_part").count().withColumn("_before", F.sum("count").over(earlier))
              .where("_before is not null").drop("count"))
    return (stored.join(F.broadcast(before), [group, "_part"], "left")
            .select(*df.columns, (F.col("_place") + F.coalesce("_before", F.lit(0))).alias(name)))


def _running(df: DataFrame, value: str, order: list[str], group: list[str], combine: Callable[[str], Column]) -> DataFrame:
    """Adds ``_within``, ``combine`` over ``value`` of the rows before each in its part and group, and ``_before``, that of earlier parts."""
    stored = write_parquet(_parts(df, [*group, *order]), scratch_dir(df.sparkSession, "ordered"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each part and group in it, so a single task may order those of a group.
    before = (stored.groupBy("_part", *group).agg(combine(value).alias("_whole")).withColumn("_before", combine("_whole").over(earlier))
              .drop("_whole"))
    within = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return stored.withColumn("_within", combine(value).over(within)).join(before, ["_part", *group])


def running_max(df: DataFrame, value: str, order: list[str], name: str) -> DataFrame:
    """``df`` with the highest ``value`` of all rows before each by ``order``, null for the first.

    ``order`` must tell all rows apart. The rows are written once to the shared folder.
    """
    return _running(df, value, order, [], F.max).select(*df.columns, F.greatest("_within", "_before").alias(name))


def running_sum(df: DataFrame, value: str, order: list[str], group: list[str], name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before each in its group by ``order``, 0 for the first.

    ``order`` must tell the rows of a group apart. The rows are written once to the shared folder.
    """
    none = F.lit(0)
    return _running(df, value, order, group, F.sum).select(*df.columns, (F.coalesce("_within", none) + F.coalesce("_before", none)).alias(name))


def with_previous(df: DataFrame, values: list[str], order: list[str], group: list[str], name: str, known: str | None = None) -> DataFrame:
    """``df`` with a struct of ``order`` and ``values`` of the row before each in its group, null for the first.

    With ``known``, rows where that column is null are passed over. ``order``
    must tell the rows of a group apart, and groups must not be null. The rows
    are written once to the shared folder.
    """
    row = F.struct(*order, *values)
    marked = df.withColumn("_row", row if known is None else F.when(F.col(known).isNotNull(), row))
    # Rows come in order, so the last one before is the largest.
    return _running(marked, "_row", order, group, F.max).select(*df.columns, F.greatest("_within", "_before").alias(name))
