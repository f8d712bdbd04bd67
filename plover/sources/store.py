"""Table stores: Parquet folders (the default) or a JDBC database.

A Parquet table lives in ``<root>/<name>.parquet``, which may be a single file or a folder.
Appends go to one sub-folder per ingestion batch (``ingest_batch=<id>``), so a retried
micro-batch overwrites exactly its own earlier attempt and nothing else. Replacing a table
writes a new folder beside it and then flips the store's one small pointer file, so readers
see the old rows or the new rows of all tables replaced together, and never a half-written
table. Changing rows rewrites only the batches that hold them: the pointer file then names
the new folders of these batches, and all others stay where they are.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "ingest_batch"
# Streams of one job may replace tables of one store at the same time. Separate jobs may not.
_POINTER_LOCK = threading.Lock()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_fs(spark, path)
    fs.mkdirs(p)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine() or ""
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line file beside ``path``, then rename it over ``path`` in one step."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs, p = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, p, overwrite)


def _plain(path: str) -> str:
    """A path without its scheme, as some calls give it with one."""
    return path.split(":", 1)[-1].lstrip("/")


def new_batch_label() -> int:
    """Batch label for an append outside a stream: negative, so it never meets a stream batch id."""
    return -time.time_ns() // 1000


@dataclass
class ParquetStore:
    """Tables as Parquet under ``root``."""

    spark: SparkSession
    root: str
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    _made: set[str] = field(default_factory=set, repr=False)  # folders that this object wrote

    @property
    def _pointer(self) -> str:
        return f"{self.root}/_current/tables.json"

    def _replaced(self) -> dict[str, str | dict]:
        """Where each table that was ever replaced is now, with the folders of batches that were rewritten since."""
        return json.loads(read_text(self.spark, self._pointer)) if path_exists(self.spark, self._pointer) else {}

    def _point(self, change: Callable[[dict], dict]) -> None:
        with _POINTER_LOCK:
            write_text_atomically(self.spark, self._pointer, json.dumps(change(self._replaced())))

    def _places(self, name: str) -> tuple[str, dict[str, list[int]]]:
        """The table's folder, and by folder the rewritten batches that are read from there instead."""
        place = self._replaced().get(name, f"{self.root}/{name}.parquet")
        return (place, {}) if isinstance(place, str) else (place["location"], place["rewritten"])

    def location(self, name: str) -> str:
        return self._places(name)[0]

    def checkpoint_location(self, name: str, query: str) -> str:
        """Checkpoint folder of a stream that writes ``name``, kept with the store."""
        return f"{self.root}/_checkpoints/{name}/{query}"

    def rejects_location(self, name: str) -> str:
        return f"{self.root}/_rejects/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.location(name))

    def _scans(self, name: str) -> list[DataFrame]:
        """One scan for each folder that has batches of the table, with their label."""
        schema = self.schemas.get(name)
        if schema is not None:
            schema = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        location, rewritten = self._places(name)
        moved = [label for labels in rewritten.values() for label in labels]
        scans = []
        for folder, labels in [(location, None), *rewritten.items()]:
            df = (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(folder)
            if BATCH_COLUMN not in df.columns:
                df = df.withColumn(BATCH_COLUMN, F.lit(None).cast("bigint"))
            label = F.col(BATCH_COLUMN)
            if labels is not None:
                df = df.where(label.isin(labels))
            elif moved:
                df = df.where(label.isNull() | ~label.isin(moved))
            scans.append(df)
        return scans

    def read_batches(self, name: str) -> DataFrame:
        """The table with its ``ingest_batch`` label (null for rows written in one piece)."""
        return reduce(DataFrame.unionByName, self._scans(name))

    def read(self, name: str) -> DataFrame:
        df = self.read_batches(name)
        cols = [f.name for f in self.schemas[name].fields] if name in self.schemas else df.columns
        return df.select(*[c for c in cols if c != BATCH_COLUMN])

    def read_before(self, name: str, batch_id: int) -> DataFrame:
        """The table without the rows of stream batch ``batch_id`` (pruned by folder)."""
        df = self.read_batches(name)
        df = df.where(F.col(BATCH_COLUMN).isNull() | (F.col(BATCH_COLUMN) != F.lit(batch_id)))
        return df.drop(BATCH_COLUMN)

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        """Only the rows written as batch ``batch_id``."""
        schema = self.schemas.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.batch_folders(name)[batch_id])

    def batch_folders(self, name: str) -> dict[int, str]:
        """The folder of each batch of the table, by its label."""
        location, rewritten = self._places(name)
        places = [(label, location) for label in self._labels_in(location)]
        places += [(label, folder) for folder, labels in rewritten.items() for label in labels]
        return {label: f"{folder}/{BATCH_COLUMN}={label}" for label, folder in places}

    def _labels_in(self, folder: str) -> list[int]:
        fs, p = _hadoop_fs(self.spark, folder)
        if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return [int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH_COLUMN}=")]

    def max_id(self, name: str, exclude_batch: int | None = None) -> int | None:
        """Largest ``id`` stored, read from at most two batches that hold rows.

        Ids are assigned in write order. Labels tell the order: those of a stream count up, and those of
        other appends count down with time. So either the newest of the one or of the other kind has the largest id.
        """
        top = lambda df: df.agg(F.max("id")).collect()[0][0]
        folders = self.batch_folders(name)
        if not folders:
            return top(self.read(name)) if self.exists(name) else None
        labels = [label for label in folders if label != exclude_batch]
        found = []
        for newest_first in (sorted([x for x in labels if x >= 0], reverse=True), sorted(x for x in labels if x < 0)):
            for label in newest_first:
                largest = top(self.spark.read.parquet(folders[label]))
                if largest is not None:
                    found.append(largest)
                    break
        return max(found, default=None)

    def append(self, df: DataFrame, name: str, batch_id: int | None = None) -> None:
        """Write ``df`` as the rows of one batch. Writing the same batch again replaces it.

        A table that came as a single file or a plain folder is first copied into a batch of
        its own, since Spark doesn't read such files beside batch folders.
        """
        self.in_batches(name)
        label = new_batch_label() if batch_id is None else batch_id
        location = self.location(name)
        folder = f"{location}/{BATCH_COLUMN}={label}"
        if not path_exists(self.spark, folder):
            self._made.add(folder)
        df.write.mode("overwrite").parquet(folder)
        now, rewritten = self._places(name)
        if now != location:  # the table moved meanwhile
            self._point(lambda tables: tables | {name: self._moved(tables[name], [label], location)})
        elif any(label in labels for labels in rewritten.values()):
            self._point(lambda tables: tables | {name: self._moved(tables[name], [label])})

    @staticmethod
    def _moved(place: str | dict, labels: list[int], folder: str | None = None) -> dict:
        """A table's place once the given batches are in ``folder``, or back in the table's own one."""
        location, rewritten = (place, {}) if isinstance(place, str) else (place["location"], place["rewritten"])
        others = {f: [x for x in own if x not in labels] for f, own in rewritten.items()}
        if folder:
            others[folder] = others.get(folder, []) + labels
        others = {f: own for f, own in others.items() if own}
        return {"location": location, "rewritten": others}

    def rewrite_batches(self, changes: dict[str, tuple[DataFrame, list[int]]], replaced: dict[str, DataFrame] | None = None) -> None:
        """Replace the given batches of several tables together, and leave the others' files as they are.

        ``changes`` has for each table the new rows with their ``ingest_batch`` label, and the labels replaced. The rows
        may be computed from the table itself. ``replaced`` names tables that are replaced as a whole at the same moment.
        An error before all are written leaves every table as it was.
        """
        changes = {name: change for name, change in changes.items() if change[1]}
        folders = {name: f"{self.root}/{name}.u{uuid.uuid4().hex[:12]}.parquet" for name in changes}
        for name, (df, labels) in changes.items():
            df.write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(folders[name])
            self._made.add(folders[name])
            schema = df.drop(BATCH_COLUMN).schema
            for label in labels:  # a batch that lost all its rows still is one
                folder = f"{folders[name]}/{BATCH_COLUMN}={label}"
                if not path_exists(self.spark, folder):
                    self.spark.createDataFrame([], schema).write.parquet(folder)
        staged = self._write_whole(replaced or {})
        if changes or staged:
            place = lambda tables, name: tables.get(name, f"{self.root}/{name}.parquet")
            self._point(lambda tables: tables | staged | {n: self._moved(place(tables, n), labels, folders[n]) for n, (_, labels) in changes.items()})

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table with ``schema`` unless one exists; True if it was created."""
        if self.exists(name):
            return False
        folder = f"{self.location(name)}/{BATCH_COLUMN}={new_batch_label()}"
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
        self._made.add(folder)
        return True

    def _write_whole(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write new versions of whole tables, as concurrent jobs since they are independent; returns their folders."""
        from concurrent.futures import ThreadPoolExecutor

        stamp = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        staged = {name: f"{self.root}/{name}.v{stamp}.parquet" for name in tables}
        label = new_batch_label()

        def write(name: str) -> None:
            df = tables[name]
            if BATCH_COLUMN not in df.columns:
                df.write.mode("errorifexists").parquet(f"{staged[name]}/{BATCH_COLUMN}={label}")
            else:
                df.write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(staged[name])
            self._made.add(staged[name])

        with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 8))) as pool:
            for done in [pool.submit(write, name) for name in tables]:
                done.result()
        return staged

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables together.

        Every new table is written in full first; only then does one rename make all of them visible. An error
        before it leaves every table as it was. Rows that carry a batch label keep it.
        """
        staged = self._write_whole(tables)
        self._point(lambda current: current | staged)

    def in_batches(self, name: str) -> None:
        """Copy a table that came as a single file or a plain folder into a batch of its own."""
        if self.exists(name) and not self.batch_folders(name):
            self.replace({name: self.read(name)})

    def compact(self, name: str, file_bytes: int = 128 << 20) -> tuple[int, int]:
        """Merge the files of all batches but the newest of a stream, which a restart may write again.

        The new files have about ``file_bytes`` each. Returns the number of data files before and after. Readers see the
        old files until one rename names the new ones. A batch that a stream adds meanwhile stays where it was written
        and is read from there. Old files stay for readers that still use them, until :meth:`remove_unused`.
        """
        self.in_batches(name)
        location, folders = self.location(name), self.batch_folders(name)
        newest = max((label for label in folders if label >= 0), default=None)
        merged = [label for label in folders if label != newest]
        sizes = {label: self._file_sizes(folder) for label, folder in folders.items()}
        before = sum(map(len, sizes.values()))
        old = [size for label in merged for size in sizes[label]]
        n_files = max(1, -(-sum(old) // file_bytes))
        if len(old) <= n_files:
            return before, before
        rows = self.read_batches(name).where(F.col(BATCH_COLUMN).isin(merged)).drop(BATCH_COLUMN).coalesce(n_files)
        folder = self._write_whole({name: rows})[name]

        def point(tables: dict) -> dict:
            """Everything but what was merged is read from where it is now."""
            now, rewritten = self.batch_folders(name), {}
            if any(now.get(label) != folders[label] for label in merged):
                raise RuntimeError(f"another job changed {name} while its files were merged; it stays as that job left it")
            for label in now.keys() - set(merged):
                rewritten.setdefault(now[label].rsplit("/", 1)[0], []).append(label)
            return tables | {name: {"location": folder, "rewritten": rewritten}}

        self._point(point)
        self._keep_late_batches(name, location, folders)
        return before, sum(len(self._file_sizes(f)) for f in self.batch_folders(name).values())

    def _keep_late_batches(self, name: str, old: str, known: dict[int, str]) -> None:
        """Read batches from a table's old folder that another process finished there just before the table moved."""
        now = self.batch_folders(name)
        late = [label for label in self._labels_in(old) if label not in known and label not in now]
        if late:
            self._point(lambda tables: tables | {name: self._moved(tables[name], late, old)})

    def _file_sizes(self, folder: str) -> list[int]:
        fs, p = _hadoop_fs(self.spark, folder)
        return [f.getLen() for f in fs.listStatus(p) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]

    def remove_unused(self, name: str) -> list[str]:
        """Delete folders of the table that nothing refers to any more, as far as this object wrote them itself.

        Call it once no reader has them open. Returns the unused folders that others wrote, which it leaves alone.
        """
        used, left = set(self.batch_folders(name).values()), []
        fs, root = _hadoop_fs(self.spark, self.root)
        versions = [s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith(f"{name}.")]
        for version in versions:
            for label in self._labels_in(version):
                folder = f"{version}/{BATCH_COLUMN}={label}"
                if _plain(folder) in map(_plain, used):
                    continue
                if {_plain(folder), _plain(version)} & set(map(_plain, self._made)):
                    fs.delete(_hadoop_fs(self.spark, folder)[1], True)
                else:
                    left.append(folder)
        return left

    def storage(self, names: list[str]) -> DataFrame:
        """Rows and file bytes per table: ``table_name, table_rows, size_bytes``.

        Rows come from a count of each table; bytes are summed once per data file, read
        from Spark's file metadata, so no data column is scanned.
        """
        parts = []
        for name in names:
            scans = [
                df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")) for df in self._scans(name)
            ]
            files = reduce(DataFrame.unionByName, scans).groupBy("f").agg(F.count("*").alias("rows"), F.max("s").alias("s"))
            parts.append(
                files.agg(
                    F.lit(name).alias("table_name"),
                    F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("table_rows"),
                    F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("size_bytes"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


@dataclass
class JdbcStore:
    """Tables in a database reached through Spark's JDBC source.

    ``options`` carry the connection (``url``, ``user``, ``password``, ``driver``); they are
    always supplied by the caller. ``partitioning`` maps a table to JDBC read options
    (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``) so large tables are
    read by many tasks instead of one.
    """

    spark: SparkSession
    options: dict[str, str]
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    partitioning: dict[str, dict[str, str]] = field(default_factory=dict)
    # Alternatively, one WHERE condition per read task, for tables without a numeric column.
    predicates: dict[str, list[str]] = field(default_factory=dict)
    column_types: dict[str, str] = field(default_factory=dict)  # table -> createTableColumnTypes
    # A catalog query giving ``table_name, size_bytes`` for the tables named in ``{tables}``,
    # for example MySQL's: SELECT table_name, data_length + index_length AS size_bytes
    # FROM information_schema.tables WHERE table_schema = DATABASE() AND table_name IN ({tables})
    size_query: str | None = None

    def checkpoint_location(self, name: str, query: str) -> str:
        base = self.options.get("checkpointRoot")
        if not base:
            raise ValueError("JdbcStore needs options['checkpointRoot'] for stream checkpoints")
        return f"{base}/{name}/{query}"

    def rejects_location(self, name: str) -> str:
        base = self.options.get("checkpointRoot")
        if not base:
            raise ValueError("JdbcStore needs options['checkpointRoot'] for rejected rows")
        return f"{base}/_rejects/{name}"

    def accepted_location(self, name: str) -> str:
        """Where an ingest keeps each batch's accepted rows, as a database can't tell batches apart."""
        base = self.options.get("checkpointRoot")
        if not base:
            raise ValueError("JdbcStore needs options['checkpointRoot'] for accepted rows")
        return f"{base}/_accepted/{name}"

    def append_missing(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Append the rows of a batch, labelled ``batch_id``, that an earlier attempt hasn't stored."""
        if self.exists(name):
            stored = self.read(name).where(F.col("batch_id") == F.lit(batch_id))
            df = df.exceptAll(stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema]))
        self.append(df, name, batch_id)

    def _conn(self) -> dict[str, str]:
        return {k: v for k, v in self.options.items() if k != "checkpointRoot"}

    def read(self, name: str) -> DataFrame:
        if name in self.predicates:
            conn = self._conn()
            url = conn.pop("url")
            df = self.spark.read.jdbc(url, name, predicates=self.predicates[name], properties=conn)
        else:
            reader = self.spark.read.format("jdbc").options(**self._conn()).option("dbtable", name)
            df = reader.options(**self.partitioning.get(name, {})).load()
        df = df.toDF(*[c.lower() for c in df.columns])
        if name in self.schemas:
            df = df.select(
                *[
                    (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in self.schemas[name].fields
                ]
            )
        return df

    def read_before(self, name: str, batch_id: int) -> DataFrame:
        return self.read(name)

    def max_id(self, name: str, exclude_batch: int | None = None) -> int | None:
        """Largest stored ``id``, computed by the database."""
        df = self.spark.read.format("jdbc").options(**self._conn()).option(
            "query", f"SELECT MAX(id) AS m FROM {name}"
        ).load()
        return df.collect()[0][0]

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.format("jdbc").options(**self._conn()).option(
                "query", f"SELECT * FROM {name} WHERE 1 = 0"
            ).load().schema
            return True
        except Exception:
            return False

    def append(self, df: DataFrame, name: str, batch_id: int | None = None) -> None:
        writer = df.write.format("jdbc").options(**self._conn()).option("dbtable", name)
        if name in self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types[name])
        writer.mode("append").save()

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        if self.exists(name):
            return False
        writer = self.spark.createDataFrame([], schema).write.format("jdbc").options(**self._conn())
        if name in self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types[name])
        writer.option("dbtable", name).mode("ignore").save()
        return True

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite each table (truncate and insert). Inputs are materialised first, so a
        failure while computing leaves every table untouched."""
        for df in tables.values():
            df.persist()
            df.count()
        try:
            for name, df in tables.items():
                df.write.format("jdbc").options(**self._conn()).option("dbtable", name).option(
                    "truncate", "true"
                ).mode("overwrite").save()
        finally:
            for df in tables.values():
                df.unpersist()

    def storage(self, names: list[str]) -> DataFrame:
        """Exact rows per table; bytes from ``size_query`` when the database has a catalog for
        them (null otherwise). Catalog sizes are the database's own figures, indexes included."""
        parts = []
        for name in names:
            rows = self.read(name).agg(F.count("*").cast("bigint").alias("table_rows"))
            parts.append(rows.select(F.lit(name).alias("table_name"), "table_rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if not self.size_query:
            return out.withColumn("size_bytes", F.lit(None).cast("bigint"))
        listed = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
        sizes = self.spark.read.format("jdbc").options(**self._conn()).option(
            "query", self.size_query.format(tables=listed)
        ).load()
        sizes = sizes.toDF(*[c.lower() for c in sizes.columns]).select(
            F.col("table_name").cast("string").alias("table_name"), F.col("size_bytes").cast("bigint").alias("size_bytes")
        )
        return out.join(sizes, "table_name", "left").select("table_name", "table_rows", "size_bytes")


TableStore = ParquetStore | JdbcStore


def read_table(store: TableStore, name: str) -> DataFrame:
    """A whole stored table; raises if it cannot be read."""
    df = store.read(name)
    df.schema  # resolve now, so a missing table fails here
    return df


def append_table(df: DataFrame, store: TableStore, name: str, batch_id: int | None = None) -> None:
    """Append ``df`` to a stored table as one batch (replacing an earlier attempt of that batch)."""
    store.append(df, name, batch_id)
