"""Readers for the four input tables, checked against declared schemas.

Every reader binds columns by name, checks that each declared column exists
with a compatible type, and selects only the declared columns so that Parquet
scans prune everything else. Tables are read from ``<folder>/<name>.parquet``
(a file or a folder of part files); ``csv_records`` reads them from CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JUDGMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_uid", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("relevance", T.StringType()),
        T.StructField("judged_at", T.TimestampType()),
    ]
)

DESCRIPTIONS = T.StructType(
    [
        T.StructField("product_uid", T.LongType()),
        T.StructField("product_description", T.StringType()),
    ]
)

PRODUCT_ATTRIBUTES = T.StructType(
    [
        T.StructField("product_uid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PENDING_PAIRS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_uid", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "judgments": JUDGMENTS,
    "descriptions": DESCRIPTIONS,
    "product_attributes": PRODUCT_ATTRIBUTES,
    "pending_pairs": PENDING_PAIRS,
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or has an incompatible type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.LongType):
        return isinstance(actual, _INTEGRAL)
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return type(actual) is type(declared)


def conform(
    df: DataFrame, schema: T.StructType, table: str = "table", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select the declared columns of ``df`` by name, cast to declared types.

    Columns named in ``keep`` are passed through after the declared ones.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {missing}")
    wrong = [
        f"{f.name}: {actual[f.name].simpleString()} (expected {f.dataType.simpleString()})"
        for f in schema.fields
        if not _compatible(actual[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"{table}: incompatible types {wrong}")
    return df.select(
        *[
            F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ],
        *keep,
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small file written as one row group is read by one task, which would
    then tokenize and stem every row alone. Large inputs already arrive in
    many splits and pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one declared input table from Parquet and check its schema."""
    return spread(conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name], name))


def with_row_key(stored: DataFrame, name: str) -> DataFrame:
    """Rows read from Parquet plus ``name``, a stable key for each of them.

    The key hashes the file path with the row's position in that file, both
    read from Parquet's hidden metadata, so it is the same on every
    recomputation and needs no shuffle to assign.
    """
    return stored.select("*", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(name))


def read_descriptions_with_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions plus ``desc_row``: a product may be delivered with two identical rows, and each stays one."""
    keyed = with_row_key(spark.read.parquet(table_path(folder, "descriptions")), "desc_row")
    return spread(conform(keyed, DESCRIPTIONS, "descriptions", keep=("desc_row",)))
