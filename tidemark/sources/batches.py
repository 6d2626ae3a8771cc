"""Export batches kept in nested stage folders.

A batch is a folder that directly holds Parquet files; it may lie at any
depth below its table's folder. Batches of one table can differ in their
columns and types: folders with equal columns are scanned together, and the
scans are brought to one schema.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import align_to
from tidemark.sources.layers import path_exists

#: Column that names the batch a row came with.
BATCH = "source_batch"


def batch_folders(spark: SparkSession, path: str) -> list[str]:
    """Every folder below ``path``, at any depth, that directly holds data files.

    Hidden files and folders, such as those of a write in progress, are skipped.
    """
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, open_folders = [], [root]
    while open_folders:
        folder = open_folders.pop()
        entries = [e for e in fs.listStatus(folder) if not e.getPath().getName().startswith(("_", "."))]
        open_folders += [e.getPath() for e in entries if e.isDirectory()]
        if any(e.isFile() for e in entries):
            found.append(folder.toString())
    return sorted(found)


def common_schema(declared: T.StructType, schemas: list[T.StructType]) -> T.StructType:
    """``declared`` and, before its last column, every column that only some of ``schemas`` have.

    Declared types win. Where batches disagree on the type of any other
    column, it becomes text, which can hold all of their values.
    """
    kinds: dict[str, list[T.DataType]] = defaultdict(list)
    for field in (f for schema in schemas for f in schema.fields):
        if field.name not in declared.fieldNames() and field.dataType not in kinds[field.name]:
            kinds[field.name].append(field.dataType)
    added = [T.StructField(name, types[0] if len(types) == 1 else T.StringType()) for name, types in kinds.items() if types]
    return T.StructType([*declared.fields[:-1], *added, declared.fields[-1]])


def _folder_label() -> Column:
    """Name of the folder that holds a row's file, without the ``key=`` that Spark puts before it."""
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return F.regexp_replace(folder, "^[^=]*=", "")


def read_batches(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """The rows of all batches below ``path`` in one schema, with the name of their batch folder in ``source_batch``.

    Columns that a batch lacks are NULL in its rows. Without batches the result is empty.
    """
    alike: dict[str, list[str]] = defaultdict(list)
    schemas: dict[str, T.StructType] = {}
    for folder in batch_folders(spark, path):
        schema = spark.read.option("mergeSchema", True).parquet(folder).schema
        schemas.setdefault(schema.json(), schema)
        alike[schema.json()].append(folder)
    held = common_schema(declared, list(schemas.values()))
    schema = T.StructType([*held.fields, T.StructField(BATCH, T.StringType())])
    if not alike:
        return spark.createDataFrame([], schema)
    scans = []
    for key, folders in alike.items():
        batches = spark.read.schema(schemas[key]).parquet(*folders).withColumn(BATCH, _folder_label())
        scans.append(align_to(batches, schema))
    return reduce(DataFrame.unionByName, scans)
