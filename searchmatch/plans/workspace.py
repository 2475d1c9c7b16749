"""Saved intermediate tables of one input folder.

Derived tables (vocabulary, stems, inverse document frequencies, the feature
table) are written as Parquet under the session's ``spark.checkpoint.dir``,
in a folder named after a fingerprint of the inputs and of this library's
code. Writing them cuts lineage, lets later jobs reuse them, and lets a rerun
after a stop pick up every table that was completely written.

A table counts as written only when its folder exists with Spark's
``_SUCCESS`` marker. Each write goes to a fresh staging folder and is renamed
into place, so a reader never sees a partial table. Staging folders left by a
stopped run stay where they are and are ignored; the only thing ever deleted
is a copy this same run made inside a table another writer published first.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


@cache
def _code_fingerprint() -> str:
    digest = hashlib.sha256()
    for folder, _, files in sorted(os.walk(_PACKAGE_DIR)):
        for name in sorted(files):
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                digest.update(os.path.relpath(path, _PACKAGE_DIR).encode())
                with open(path, "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()


class HadoopFiles:
    """Existence checks, folder creation and renames through Hadoop's file system API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._path(src)
        d, _ = self._path(dst)
        return bool(fs.rename(s, d))

    def delete(self, path: str) -> None:
        p, fs = self._path(path)
        fs.delete(p, True)

    def listing(self, path: str) -> list[tuple[str, int, int]]:
        """(name, length, modification time) of the files under ``path``."""
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        out = []
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
        return sorted(out)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of the files under ``paths`` and of the library code."""
    files = HadoopFiles(spark)
    digest = hashlib.sha256(_code_fingerprint().encode())
    for path in paths:
        digest.update(path.encode())
        for entry in files.listing(path):
            digest.update(repr(entry).encode())
    return digest.hexdigest()[:24]


class Workspace:
    """A folder of saved tables and models derived from one set of inputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    @classmethod
    def for_paths(cls, spark: SparkSession, paths: list[str]) -> "Workspace":
        """What is derived from the files under ``paths``, as they are now."""
        return cls(spark, f"{checkpoint_root(spark)}/searchmatch/{input_fingerprint(spark, paths)}")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> "Workspace":
        return cls.for_paths(spark, [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables])

    @classmethod
    def for_state(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """What grows with an input folder (merged tables, streams) and outlives changes of its files."""
        key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:24]
        return cls(spark, f"{checkpoint_root(spark)}/searchmatch/state/{key}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def is_complete(self, name: str) -> bool:
        return self.files.exists(f"{self.path(name)}/_SUCCESS")

    def staging_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"

    def publish(self, staging: str, name: str) -> bool:
        """Move a completely written folder into place; False if another writer was first.

        If another writer published the same table in the meantime, some file
        systems move the staging folder inside the published one instead of
        failing; that nested copy was written by this run and is removed.
        """
        if self.is_complete(name):
            return False
        self.files.mkdirs(self.path(name).rsplit("/", 1)[0])
        first = self._move(staging, self.path(name))
        if not self.is_complete(name):
            raise OSError(f"could not move {staging} to {self.path(name)}")
        return first

    def _move(self, staging: str, target: str) -> bool:
        moved = self.files.rename(staging, target)
        nested = f"{target}/{staging.rsplit('/', 1)[1]}"
        if self.files.exists(nested):
            self.files.delete(nested)
            return False
        return moved

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read saved table ``name``, building and saving it first if needed."""
        if not self.is_complete(name):
            staging = self.staging_path(name)
            build().write.parquet(staging)
            self.publish(staging, name)
        return self.spark.read.parquet(self.path(name))

    def saver(self, job: str) -> Callable[[DataFrame, str], DataFrame]:
        """A function that saves the tables of one run of ``job`` in a new folder, and reads them back."""
        folder = f"runs/{job}-{uuid.uuid4().hex}"
        return lambda rows, name: self.table(f"{folder}/{name}", lambda: rows)

    def model(self, name: str, fit: Callable[[], object], loader: Callable[[str], object]):
        """Load saved MLlib model ``name``, fitting and saving it first if needed."""
        marker = f"{self.path(name)}/metadata/_SUCCESS"
        if not self.files.exists(marker):
            staging = self.staging_path(name)
            fit().save(staging)
            if not self.files.exists(marker):
                self.files.mkdirs(self.path(name).rsplit("/", 1)[0])
                self._move(staging, self.path(name))
        return loader(self.path(name))
