"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchmatch.plans.workspace import checkpoint_root


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet under the shared ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, so lost executors repeat no earlier stage, and gives Spark the real size.
    Each call takes a new folder; a cluster clears old ones as it does its checkpoints.
    """
    path = f"{checkpoint_root(frame.sparkSession)}/corpus/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def document_key(*columns: str) -> Column:
    """16 bytes that name a row by its values, nulls included. Rows equal in them all share the key."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\0", *parts)))


def packed(documents: DataFrame, name: str, *columns: str) -> DataFrame:
    """``row``, a whole row of ``documents``, and its ``document_key`` of ``columns`` as ``name``.

    ``row.*`` gives the row back, whatever its columns are called.
    """
    return documents.select(F.struct("*").alias("row"), document_key(*columns).alias(name))
