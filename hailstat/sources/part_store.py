"""Tables kept in parts, such as days or hash buckets, of which a batch rewrites only those it touches.

Every commit writes the new parts to folders of their own and then a manifest
that names the folder of each part of every table.  The manifest appears at
once, so readers see all of a commit or nothing, also when it spans several
tables.  A run that stops before leaves folders that no manifest names.
"""

from __future__ import annotations

import json
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


class Staged(NamedTuple):
    """New contents of some parts of a table; parts without rows disappear."""

    table: str
    folder: str
    touched: list[str]


class PartStore:
    """The tables below ``path``, as the newest manifest describes them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._to_path = hadoop.Path
        self._files = hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        numbers = [int(m[1]) for name in self._names(f"{self.path}/manifests") if (m := re.fullmatch(r"(\d+)\.json", name))]
        self.version = max(numbers, default=0)
        self.parts: dict[str, dict[str, str]] = {}
        if numbers:
            text = self.spark.read.text(self._manifest(self.version), wholetext=True).first()[0]
            self.parts = json.loads(text)

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version:09d}.json"

    def _names(self, folder: str) -> list[str]:
        path = self._to_path(folder)
        return [s.getPath().getName() for s in self._files.listStatus(path)] if self._files.exists(path) else []

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame | None:
        """The table, or only some of its parts; None if there is nothing."""
        known = self.parts.get(table, {})
        folders = [f"{self.path}/{known[p]}" for p in (known if parts is None else parts) if p in known]
        return self.spark.read.parquet(*folders) if folders else None

    def stage(self, table: str, rows: DataFrame, touched: list[str], placed: bool = False) -> Staged:
        """Write the new contents of the touched parts; ``rows`` names each row's part in the column "part".

        Spark sizes the files: it splits a large part and packs small ones together.
        With ``placed`` the rows of a part already lie together and are not shuffled.
        """
        folder = f"{table}/{uuid.uuid4().hex}"
        (rows if placed else rows.hint("rebalance", F.col(PART))).write.partitionBy(PART).parquet(f"{self.path}/{folder}")
        return Staged(table, folder, touched)

    def read_staged(self, staged: Staged, rows: DataFrame) -> DataFrame:
        """What was staged, with the columns of ``rows``; not yet visible to others."""
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{staged.folder}")

    def commit(self, *staged: Staged) -> None:
        """Make staged parts current, all at once; raises if another run has committed meanwhile."""
        parts = {table: dict(folders) for table, folders in self.parts.items()}
        for table, folder, touched in staged:
            own = parts.setdefault(table, {})
            for part in touched:
                own.pop(part, None)
            written = (n for n in self._names(f"{self.path}/{folder}") if n.startswith(f"{PART}="))
            own.update({n.removeprefix(f"{PART}="): f"{folder}/{n}" for n in written})
        self._files.mkdirs(self._to_path(f"{self.path}/manifests"))
        draft = self._to_path(f"{self.path}/manifests/{uuid.uuid4().hex}.draft")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(parts, indent=0).encode()))
        out.close()
        target = self._to_path(self._manifest(self.version + 1))
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another run has committed version {self.version + 1} of {self.path}")
        self.parts, self.version = parts, self.version + 1
