"""Published tables with all-or-nothing replace and append, on any Hadoop file system.

Spark cannot overwrite a Parquet folder that the same job is reading (the
write deletes its own input), and a failed overwrite leaves nothing behind.
So every write goes to a fresh data folder that nothing reads yet, and the
table only changes when a small numbered commit file naming its data folders
is created. Creating that file is one exclusive ``create``: a reader sees the
old version or the new one, never a half-written table, and a run stopped at
any point leaves the last commit intact. Old data folders are never touched;
removing them is left to the operator's retention policy.

Layout under ``<root>/<table>/``: ``data-<id>/`` Parquet folders and
``_commits/<version>.json`` holding ``{"folders": [...], "schema": ..., "rows": ...}``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

COMMITS = "_commits"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # File-system helpers.

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        path = self._Path(f"{self._table(name)}/{COMMITS}")
        if not self._fs.exists(path):
            return []
        return sorted(int(s.getPath().getName().split(".")[0]) for s in self._fs.listStatus(path)
                      if s.getPath().getName().endswith(".json"))

    def _read_commit(self, name: str, version: int) -> dict:
        stream = self._fs.open(self._Path(f"{self._table(name)}/{COMMITS}/{version:012d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines, line = [], reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def _commit(self, name: str, folders: list[str], schema: StructType, base_version: int | None,
                rows: int | None = None, meta: dict | None = None) -> int:
        version = (base_version or 0) + 1
        final = self._Path(f"{self._table(name)}/{COMMITS}/{version:012d}.json")
        draft = self._Path(f"{self._table(name)}/{COMMITS}/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        body = {"folders": folders, "schema": schema.json(), "rows": rows, "meta": meta or {}}
        try:
            out.write(bytearray(json.dumps(body).encode("utf-8")))
        finally:
            out.close()
        # The finished file moves to its name in one step, which fails when another writer took the version.
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        files.rename(draft, final, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return version

    # Table operations.

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def version(self, name: str) -> int | None:
        v = self._versions(name)
        return v[-1] if v else None

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default latest), or None when it has never been written."""
        v = version if version is not None else self.version(name)
        if v is None:
            return None
        commit = self._read_commit(name, v)
        return self._read_folders(name, commit["folders"], commit)

    def read_added(self, name: str, version: int | None = None) -> DataFrame | None:
        """Only the rows a given commit (default latest) added to the table."""
        v = version if version is not None else self.version(name)
        if v is None:
            return None
        commit = self._read_commit(name, v)
        before = set(self._read_commit(name, v - 1)["folders"]) if v > 1 else set()
        return self._read_folders(name, [f for f in commit["folders"] if f not in before], commit)

    def rows(self, name: str, version: int | None = None) -> int:
        """The number of rows at ``version`` (default latest), from its commit file; 0 when the table has never been written.

        Commit files without a number, as earlier releases wrote them, make it count the table.
        """
        v = version if version is not None else self.version(name)
        if v is None:
            return 0
        rows = self._read_commit(name, v).get("rows")
        return self.read(name, v).count() if rows is None else rows

    def changed_rows(self, name: str, old: int, new: int) -> tuple[int, int]:
        """How many rows of version ``old`` are missing in ``new``, and the reverse; nulls are equal, and copies count.

        Data folders that both versions hold cancel out, so only the others are read. Rows are told apart by two 64-bit
        hashes, which move faster than the rows. Hashes leave out nulls, so the places of the nulls are hashed too; nested
        columns are compared as they are.
        """
        before, after = self._read_commit(name, old), self._read_commit(name, new)
        gone = self._read_folders(name, [f for f in before["folders"] if f not in after["folders"]], after)
        come = self._read_folders(name, [f for f in after["folders"] if f not in before["folders"]], after)
        nested = [f.name for f in gone.schema.fields if isinstance(f.dataType, (StructType, ArrayType, MapType))]
        flat = [c for c in gone.columns if c not in nested]
        nulls = F.array(*[F.col(c).isNull() for c in flat])
        keys = [*nested, *[F.xxhash64(F.lit(seed), nulls, *flat).alias(f"_hash{seed}") for seed in (1, 2)]]
        rows = gone.select(*keys, F.lit(1).alias("_copies")).unionByName(come.select(*keys, F.lit(-1).alias("_copies")))
        left = rows.groupBy(*[c for c in rows.columns if c != "_copies"]).agg(F.sum("_copies").alias("_copies"))
        found = left.agg(*[F.coalesce(F.sum(F.greatest(c, F.lit(0))), F.lit(0)) for c in (F.col("_copies"), -F.col("_copies"))]).first()
        return found[0], found[1]

    def _read_folders(self, name: str, folders: list[str], commit: dict) -> DataFrame:
        schema = StructType.fromJson(json.loads(commit["schema"]))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._table(name)}/{f}" for f in folders])

    def _write(self, name: str, df: DataFrame) -> tuple[str, int]:
        folder = f"data-{uuid.uuid4().hex}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self._table(name)}/{folder}")
        return folder, int(obs.get["rows"])

    def meta(self, name: str) -> dict:
        """Metadata stored with the latest commit (for example the last stream batch applied)."""
        v = self.version(name)
        return self._read_commit(name, v).get("meta", {}) if v is not None else {}

    def replace(self, name: str, df: DataFrame, meta: dict | None = None) -> int:
        """Publish ``df`` as the whole table; returns the rows written."""
        base = self.version(name)
        folder, rows = self._write(name, df)
        self._commit(name, [folder], df.schema, base, rows, meta)
        return rows

    def append(self, name: str, df: DataFrame, meta: dict | None = None) -> int:
        """Add ``df``'s rows to the table (creating it if absent); returns the rows written.

        Columns that only one side has are null in the other's rows.
        """
        base = self.version(name)
        commit = self._read_commit(name, base) if base is not None else {"folders": [], "schema": df.schema.json()}
        fields = StructType.fromJson(json.loads(commit["schema"])).fields
        known = {f.name for f in fields}
        schema = StructType(fields + [f for f in df.schema.fields if f.name not in known])
        folder, rows = self._write(name, df)
        self._commit(name, commit["folders"] + [folder], schema, base, self.rows(name, base) + rows, meta)
        return rows
