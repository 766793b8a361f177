"""Landed tables: one Parquet file or folder per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstream.schemas import TABLE_SCHEMAS


#: Bytes of files that a micro-batch takes, so that no job holds a whole topic at once.
BATCH_BYTES = 1 << 30


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_parquet(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None, recursive: bool = False
) -> DataFrame:
    """Streaming read of Parquet files at ``path`` with a declared schema.

    A folder is watched for new files.  A single file is read through its
    parent folder with a file-name filter, because the file source watches
    folders only.  ``recursive`` reads every file below the folder without
    inferring partition columns from sub-folder names.  A batch takes about
    ``BATCH_BYTES``, or so many files if a number is given.
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent or "/")
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a landed table; new files under it become new batches."""
    return stream_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)
