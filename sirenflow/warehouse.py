"""A folder of tables in three namespaces: raw, staging and mart.

Every table lives in `<root>/<namespace>/<table>/`. A write never touches
earlier files: it lands in a new `part-set` folder and then appends one row to
the table's commit log (`_log/`), naming the folders that make up the new
version. Readers take the newest committed version, so a table is always
readable and complete, even while a writer is running or after it died
between writing files and committing. A version may reuse folders of an
earlier one, which lets a job rewrite only some days of a table.

A version may carry the stamp of the load that wrote it, so that the table can
be read as it stood after a given load. `expire` gives old versions up. It
deletes only files that the same `Warehouse` object wrote; others it leaves to
the operator.

A folder column whose name begins with an underscore, such as `_month`, only
decides where rows are stored. It is no column of the table.

Several tables become visible under their names together by `publish`: one
appended row set says which files all of them consist of.

One writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sirenflow.session import checkpoint_dir

NAMESPACES = ("raw", "staging", "mart")
#: As `append_to`: add to the newest version, whatever its tag.
NEWEST = 2 ** 62

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("paths", T.ArrayType(T.StringType()), False),
    T.StructField("partition_column", T.StringType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("tag", T.LongType(), True),
    T.StructField("stamp", T.TimestampNTZType(), True),
    T.StructField("expired", T.BooleanType(), True),
])
_RELEASE_SCHEMA = T.StructType([
    T.StructField("release", T.LongType(), False),
    T.StructField("namespace", T.StringType(), False),
    T.StructField("table", T.StringType(), False),
    T.StructField("paths", T.ArrayType(T.StringType()), False),
])


class Warehouse:
    """Tables under one root folder, read and written through Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit-log rows per table, read once and extended by this object's
        # own commits (one writer per table).
        self._logs: dict[tuple[str, str], list[dict]] = {}
        # Part-sets written by this object; nothing else is ever deleted.
        self._own_sets: set[str] = set()
        self._staged: dict[tuple[str, str], list[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """A new, empty warehouse inside the session's shared checkpoint folder."""
        base = checkpoint_dir(spark).rstrip("/")
        return cls(spark, f"{base}/warehouse-{uuid.uuid4().hex[:12]}")

    # -- layout -------------------------------------------------------------
    def table_dir(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def create_namespaces(self) -> None:
        """Register the three namespaces in the session catalog."""
        for ns in NAMESPACES:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{self.root}/{ns}'")

    # -- commit log ---------------------------------------------------------
    def _log_rows(self, namespace: str, table: str) -> list[dict]:
        key = (namespace, table)
        if key not in self._logs:
            rows = self._read_log(self.table_dir(namespace, table) + "/_log", _LOG_SCHEMA)
            gone = {r["version"] for r in rows if r["expired"]}
            self._logs[key] = sorted((r for r in rows if r["version"] not in gone), key=lambda r: r["version"])
        return self._logs[key]

    def _read_log(self, path: str, schema: T.StructType) -> list[dict]:
        try:
            return [r.asDict() for r in self.spark.read.schema(schema).parquet(path).collect()]
        except Exception as exc:  # a missing log means nothing was written yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return []

    def _append_log(self, path: str, schema: T.StructType, entries: list[dict]) -> None:
        """All entries in one file, so that readers see all of them or none."""
        rows = [tuple(e[f.name] for f in schema.fields) for e in entries]
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def current(self, namespace: str, table: str, before_tag: int | None = None):
        """The newest committed version's entry, or None when the table is absent.

        With `before_tag`, versions tagged `before_tag` or later are ignored:
        a replayed streaming batch then starts from the state its first
        attempt started from.
        """
        rows = self._log_rows(namespace, table)
        if before_tag is not None:
            rows = [r for r in rows if r["tag"] is None or r["tag"] < before_tag]
        return rows[-1] if rows else None

    def exists(self, namespace: str, table: str) -> bool:
        return self.current(namespace, table) is not None

    def _commit(self, namespace: str, table: str, paths: list[str],
                partition_column: str | None, rows: int | None, tag: int | None = None,
                stamp: dt.datetime | None = None) -> int:
        log = self._log_rows(namespace, table)
        version = 1 if not log else log[-1]["version"] + 1
        entry = {"version": version, "paths": list(paths), "partition_column": partition_column,
                 "committed_at": dt.datetime.now(), "rows": rows, "tag": tag, "stamp": stamp, "expired": False}
        self._append_log(self.table_dir(namespace, table) + "/_log", _LOG_SCHEMA, [entry])
        log.append(entry)
        return version

    # -- read / write -------------------------------------------------------
    def read(self, namespace: str, table: str, schema: T.StructType | None = None,
             before_tag: int | None = None) -> DataFrame:
        head = self.current(namespace, table, before_tag)
        if head is None:
            raise FileNotFoundError(f"{namespace}.{table} does not exist in {self.root}")
        return self._read_version(head, namespace, table, schema)

    def _read_version(self, head: dict, namespace: str, table: str, schema: T.StructType | None) -> DataFrame:
        if _hidden(head["partition_column"]):
            if not head["paths"] and schema is None:
                raise ValueError(f"{namespace}.{table} is empty; pass its schema to read it")
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(*head["paths"]) if head["paths"] else self.spark.createDataFrame([], schema)
        if not head["partition_column"]:
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(*head["paths"])
        # Partition folders may come from several part-sets; each set is read
        # with its own base path so the partition column is recovered.
        by_set: dict[str, list[str]] = {}
        for path in head["paths"]:
            by_set.setdefault(path[: path.index(_set_of(path)) + len(_set_of(path))], []).append(path)
        parts = []
        for base, paths in sorted(by_set.items()):
            reader = self.spark.read.option("basePath", base)
            if schema is not None:
                reader = reader.schema(schema)
            parts.append(reader.parquet(*paths))
        if not parts:
            if schema is None:
                raise ValueError(f"{namespace}.{table} is empty; pass its schema to read it")
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        return out

    def read_partitions(self, namespace: str, table: str, column: str, values: list, schema: T.StructType,
                        before_tag: int | None = None) -> DataFrame:
        """Only the rows stored in the folders of some values of the hidden folder column."""
        wanted = {_partition_text(v) for v in values}
        head = self.current(namespace, table, before_tag)
        paths = [p for p in head["paths"] if _value_of(p, column) in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_or_none(self, namespace: str, table: str, schema=None,
                     before_tag: int | None = None) -> DataFrame | None:
        if self.current(namespace, table, before_tag) is None:
            return None
        return self.read(namespace, table, schema, before_tag)

    def register(self, namespace: str, table: str, paths: list[str]) -> None:
        """Adopt existing Parquet files as a table version without copying them."""
        self._commit(namespace, table, list(paths), None, None)

    def write(self, namespace: str, table: str, df: DataFrame,
              partition_by: str | None = None, sort_within: list[str] | None = None,
              max_records_per_file: int | None = None, tag: int | None = None,
              append_to: int | None = None, by_range: bool = False, stamp: dt.datetime | None = None,
              options: dict[str, str] | None = None) -> DataFrame:
        """Replace the table's content with `df` and return the table read back.

        With `partition_by`, files are split into one folder per value and
        sorted within files by `sort_within`; a value that has no rows simply
        gets no folder, so rewriting drops partitions left empty.
        `tag` labels the version (a streaming batch id). With `append_to`,
        the new files are added to the version current before that tag
        instead of replacing it. `by_range` range-partitions on the folder
        and sort columns (for large tables, so a busy folder spans many
        tasks); otherwise rows are hashed by the folder column, one task per
        folder, which suits small tables such as the rollup. `stamp` is the
        load that the version holds, see `as_of_load`. `options` are settings
        for the Parquet files.
        """
        paths = self._store(namespace, table, df, partition_by, sort_within, max_records_per_file, by_range, options)
        if append_to is not None:
            base = self.current(namespace, table, append_to)
            paths = (list(base["paths"]) if base is not None else []) + paths
        self._commit(namespace, table, paths, partition_by, None, tag, stamp)
        return self.read(namespace, table, _without_folder(df, partition_by))

    def _store(self, namespace: str, table: str, df: DataFrame, partition_by: str | None = None,
               sort_within: list[str] | None = None, max_records_per_file: int | None = None,
               by_range: bool = False, options: dict[str, str] | None = None) -> list[str]:
        """Write a new part-set; returns its folders."""
        target = f"{self.table_dir(namespace, table)}/{_new_set()}"
        self._own_sets.add(target)
        writer = _laid_out(df, partition_by, sort_within, by_range).write.mode("errorifexists").options(**(options or {}))
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if not partition_by:
            writer.parquet(target)
            return [target]
        writer.partitionBy(partition_by).parquet(target)
        return self._partition_paths(target, df.drop(partition_by).schema)

    def replace_partitions(self, namespace: str, table: str, df: DataFrame,
                           partition_by: str, changed_values: DataFrame | list,
                           sort_within: list[str] | None = None, by_range: bool = False, tag: int | None = None,
                           stamp: dt.datetime | None = None) -> DataFrame:
        """Rewrite only the partitions named in `changed_values`.

        `df` holds the new rows of exactly those partitions. Folders of other
        partitions are carried over unchanged from the current version, or
        from the one before `tag`. A table that isn't stored by this column
        yet is written whole, for which `df` must have all rows.
        """
        head = self.current(namespace, table, tag)
        if head is None or head["partition_column"] != partition_by:
            return self.write(namespace, table, df, partition_by, sort_within, tag=tag, by_range=by_range, stamp=stamp)
        if isinstance(changed_values, DataFrame):
            changed_values = [r[0] for r in changed_values.distinct().collect()]
        changed = {_partition_text(v) for v in changed_values}
        kept = [p for p in head["paths"] if _value_of(p, partition_by) not in changed]
        fresh = self._store(namespace, table, df, partition_by, sort_within, by_range=by_range) if changed else []
        self._commit(namespace, table, kept + fresh, partition_by, None, tag, stamp)
        return self.read(namespace, table, _without_folder(df, partition_by))

    # -- versions -------------------------------------------------------------
    def as_of_load(self, namespace: str, table: str, stamp: dt.datetime,
                   schema: T.StructType | None = None) -> DataFrame | None:
        """The table as the newest load stamped at or before `stamp` left it; None if there is none."""
        heads = [r for r in self._log_rows(namespace, table) if r["stamp"] is not None and r["stamp"] <= stamp]
        if not heads:
            return None
        return self._read_version(max(heads, key=lambda r: (r["stamp"], r["version"])), namespace, table, schema)

    def load_stamps(self, namespace: str, table: str) -> list[dt.datetime]:
        """Stamps of the loads whose versions can still be read, oldest first."""
        return sorted({r["stamp"] for r in self._log_rows(namespace, table) if r["stamp"] is not None})

    def expire(self, namespace: str, table: str, keep_from: dt.datetime) -> list[str]:
        """Give up the versions that no `as_of_load` from `keep_from` on can return, and free their files.

        Versions share files, so a file goes only if no version left has it.
        Returns the files that nothing uses any more but that another run
        wrote; those are left where they are.
        """
        log = self._log_rows(namespace, table)
        current = max((r["stamp"] for r in log if r["stamp"] is not None and r["stamp"] <= keep_from), default=keep_from)
        newest = {r["stamp"]: r["version"] for r in log}
        stays = [r for r in log if r is log[-1] or (
            r["stamp"] is not None and r["stamp"] >= current and newest[r["stamp"]] == r["version"])]
        gone = [r for r in log if r not in stays]
        if not gone:
            return []
        # Readers must not find a version whose files are going; so it leaves the log first.
        self._append_log(self.table_dir(namespace, table) + "/_log", _LOG_SCHEMA, [{**r, "expired": True} for r in gone])
        self._logs[namespace, table] = stays
        used = {p for r in stays for p in r["paths"]}
        unused = sorted({p for r in gone for p in r["paths"]} - used)
        return [p for p in unused if not self._delete_own(p)]

    def _delete_own(self, path: str) -> bool:
        """Delete a folder if it lies in a part-set that this object wrote."""
        name = _set_of(path)
        if not any(own.endswith("/" + name) for own in self._own_sets if name):
            return False
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    # -- names ----------------------------------------------------------------
    def publish(self, tables: dict[tuple[str, str], DataFrame]) -> int:
        """Make tables that were just stored by `stage` visible under their names, all at once; returns the release."""
        release = 1 + max((r["release"] for r in self._releases()), default=0)
        self._append_log(f"{self.root}/_releases", _RELEASE_SCHEMA, [
            {"release": release, "namespace": ns, "table": t, "paths": self._staged[ns, t]} for ns, t in tables])
        self.use_published()
        return release

    def discard(self, tables: dict[tuple[str, str], DataFrame]) -> None:
        """Drop tables that `stage` stored and nothing will publish."""
        for name in tables:
            for path in self._staged.pop(name):
                self._delete_own(path)

    def land(self, namespace: str, table: str, df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
        """Add rows to a table and return only these, read back, so that their source isn't asked again."""
        self.write(namespace, table, df, append_to=NEWEST, options=options)
        return self.spark.read.schema(df.schema).parquet(self.current(namespace, table)["paths"][-1])

    def stage(self, namespace: str, table: str, df: DataFrame) -> DataFrame:
        """Store rows that nobody reads by name yet, and return them read back."""
        self._staged[namespace, table] = self._store(namespace, table, df)
        return self.spark.read.schema(df.schema).parquet(*self._staged[namespace, table])

    def _releases(self) -> list[dict]:
        return self._read_log(f"{self.root}/_releases", _RELEASE_SCHEMA)

    def use_published(self) -> int | None:
        """Let the names in this session's catalog follow the newest release; returns its number.

        A session that calls this sees all tables of one release, whatever is
        published meanwhile.
        """
        rows = self._releases()
        newest = max((r["release"] for r in rows), default=None)
        for r in rows:
            if r["release"] == newest:
                self._name(r["namespace"], r["table"], r["paths"])
        return newest

    def name_current(self, namespace: str, table: str) -> str:
        """Let `namespace.table` in this session's catalog read the current version."""
        head = self.current(namespace, table)
        return self._name(namespace, table, head["paths"])

    def _name(self, namespace: str, table: str, paths: list[str]) -> str:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        files = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
        self.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{table} AS {files}")
        return f"{namespace}.{table}"

    def create_if_absent(self, namespace: str, table: str, schema: T.StructType) -> bool:
        """Create an empty table with `schema` unless one exists; True if created."""
        if self.exists(namespace, table):
            return False
        self.write(namespace, table, self.spark.createDataFrame([], schema))
        return True

    def _partition_paths(self, target: str, schema: T.StructType) -> list[str]:
        # File listing only (no data is read): the folders holding the files, of which an empty table has none.
        files = self.spark.read.schema(schema).parquet(target).inputFiles()
        return sorted({f.rsplit("/", 1)[0] for f in files})


def _laid_out(df: DataFrame, partition_by: str | None, sort_within: list[str] | None,
              by_range: bool) -> DataFrame:
    """Place rows for a partitioned write, then sort them within tasks.

    Range partitioning on (folder, sort columns) keeps each folder in few,
    sorted files while a large folder, such as a busy month, still spans many
    tasks; it samples its input first. Hashing by the folder column puts each
    folder in one task and file, which is right for small tables.
    """
    keys = ([partition_by] if partition_by else []) + list(sort_within or [])
    if not keys:
        return df
    if partition_by:
        df = df.repartitionByRange(*keys) if by_range else df.repartition(partition_by)
    return df.sortWithinPartitions(*keys)


def _hidden(partition_column: str | None) -> bool:
    return bool(partition_column) and partition_column.startswith("_")


def _without_folder(df: DataFrame, partition_column: str | None) -> T.StructType | None:
    """The table's own schema where a hidden column makes the folders; None where reading finds it."""
    return df.drop(partition_column).schema if _hidden(partition_column) else None


def _new_set() -> str:
    return "part-set-" + dt.datetime.now().strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _set_of(path: str) -> str:
    for piece in path.split("/"):
        if piece.startswith("part-set-"):
            return piece
    return ""


def _value_of(path: str, column: str) -> str | None:
    for piece in path.rstrip("/").split("/"):
        if piece.startswith(column + "="):
            return piece.split("=", 1)[1]
    return None


def _partition_text(value) -> str:
    from urllib.parse import quote
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        if value.microsecond:
            text += "." + f"{value.microsecond:06d}".rstrip("0")
        return quote(text, safe="-_.")
    return quote(str(value), safe="-_.")
