"""An append-only sink of micro-batch folders that tolerates replays.

Each micro-batch is written to a fresh staging folder and renamed to
``batch=<id>`` once complete. If Spark replays a batch after a failure and the
folder is already there, the replay writes nothing, so every row lands once.
Readers list ``batch=*`` folders only; staging folders start with an
underscore and are ignored by Spark's file listing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from searchmatch.plans.workspace import Workspace


class BatchFolderSink:
    """Micro-batch outputs of one streaming job, one folder per batch id."""

    def __init__(self, workspace: Workspace, name: str):
        self.ws = workspace
        self.name = name

    def batch_name(self, batch_id: int) -> str:
        return f"{self.name}/batch={batch_id:09d}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = self.batch_name(batch_id)
        if self.ws.is_complete(target):
            return
        staging = self.ws.staging_path(self.name.replace("/", "_"))
        df.write.parquet(staging)
        self.ws.publish(staging, target)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        path = self.ws.path(self.name)
        if not self.ws.files.exists(path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{path}/batch=*")


def home_of(workspace: Workspace, name: str, source: str) -> str:
    """Folder in ``workspace`` for the checkpoint and output of a stream over the files of ``source``.

    The checkpoint knows which files were read, and added ones continue there. As a stream never reads
    a path twice, the folder is named after the oldest file: a table written anew starts a new stream.
    """
    files = [(modified, path, size) for path, size, modified in workspace.files.listing(source) if path.rsplit("/", 1)[1][0] not in "_."]
    return f"streams/{name}/{hashlib.sha256(repr(min(files, default=None)).encode()).hexdigest()[:16]}"
