"""Reading the stored tables, in batch or as a stream.

A table is a Parquet file or folder named ``<name>.parquet`` in a tables
folder. Streams read the same files with a fixed schema so that new files
dropped into a table folder are picked up as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vidpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a Parquet table as a stream.

    A folder is followed as it is; a single file is followed through its
    parent folder with a file-name filter, since a file stream needs a folder.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].endswith(path.rstrip("/")):
        folder, file_name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table with its declared schema."""
    return stream_parquet(spark, table_path(tables_dir, name), schemas.TABLES[name], max_files_per_trigger)
