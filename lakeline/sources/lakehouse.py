"""Layered tables (Bronze, Silver, Gold) kept as external Parquet tables.

A :class:`Lakehouse` is one namespace: a database per layer, named
``<namespace>_<layer>``, whose folders sit under a shared storage root.  Tables
are external, so replacing one never deletes files:

* ``append`` adds files to the table's data folder (Bronze);
* ``replace`` writes a complete new version folder and then repoints the table
  with ``ALTER TABLE ... SET LOCATION``.  Readers see either the old or the new
  version, a failed or interrupted write leaves the previous version in place,
  and a job may replace a table it is itself reading (as an upsert does);
* ``refresh_partitions`` writes new folders only for the partitions that
  changed and swaps them in the catalog, leaving every other partition as is.

Each table's current version is also recorded in the namespace's folder, so a
later session with an empty catalog finds the tables again by the namespace's
name.

The storage root comes from the session's ``spark.checkpoint.dir`` — on a
cluster this is a shared file system that every executor can reach.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.operators.dedup import keep_latest

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

LAYERS = ("bronze", "silver", "gold")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none.

    ``spark.checkpoint.dir`` set after the context started is only a session
    setting; the context's own checkpoint folder is then taken from it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/_rdd_checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid name {name!r}: use letters, digits and underscores")
    return name


def _version_tag() -> str:
    return "v_" + uuid.uuid4().hex[:16]


def _sql_literal(value) -> str:
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


class Lakehouse:
    """One namespace of layer databases rooted under a shared folder."""

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        self.spark = spark
        self.namespace = _check_name(namespace)
        self.root = (root or shared_root(spark)).rstrip("/") + "/lakehouse"

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "lake") -> "Lakehouse":
        """A namespace of its own for one run, so runs never collide."""
        return cls(spark, f"{_check_name(prefix)}_{uuid.uuid4().hex[:12]}")

    # ----------------------------------------------------------------- naming
    def database(self, layer: str) -> str:
        return f"{self.namespace}_{_check_name(layer)}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{_check_name(table)}`"

    def folder(self, layer: str, table: str | None = None) -> str:
        base = f"{self.root}/{self.namespace}/{_check_name(layer)}"
        return base if table is None else f"{base}/{_check_name(table)}"

    # ---------------------------------------------------------------- catalog
    def ensure_layer(self, layer: str, comment: str | None = None) -> str:
        """Create the layer's database if it is absent."""
        db = self.database(layer)
        clause = f" COMMENT {_sql_literal(comment)}" if comment else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{db}`{clause} "
            f"LOCATION {_sql_literal(self.folder(layer))}"
        )
        return db

    def exists(self, layer: str, table: str) -> bool:
        """Whether the namespace has the table.

        A session whose catalog does not know a table that an earlier session
        wrote registers it again from the record in the namespace's folder.
        """
        if self.spark.catalog.tableExists(f"`{self.database(layer)}`.`{_check_name(table)}`"):
            return True
        known = self.recall(f"{layer}.{table}")
        if known is None:
            return False
        self.ensure_layer(layer)
        schema = T.StructType.fromJson(known["schema"])
        self._register(self.name(layer, table), schema, known["path"], known["partition_by"], known["places"])
        return True

    def forget(self) -> None:
        """Drop the namespace's tables from the session catalog; their files and records stay."""
        for layer in LAYERS:
            if self.spark.catalog.databaseExists(self.database(layer)):
                for table in self.spark.catalog.listTables(self.database(layer)):
                    if table.isTemporary:
                        continue
                    kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
                    self.spark.sql(f"DROP {kind} IF EXISTS {self.name(layer, table.name)}")

    # ---------------------------------------------------------------- records
    def record(self, key: str, value: dict) -> None:
        """Store a small record in the namespace's folder, replacing an earlier one in one step."""
        jvm, conf = self.spark._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.namespace}/_records/{key}.json")
        fs = target.getFileSystem(conf)
        target = fs.makeQualified(target)
        draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"{key}.{uuid.uuid4().hex}.draft")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(value).encode()))
        out.close()
        rename = jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename").getEnumConstants()
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = next(r for r in rename if r.toString() == "OVERWRITE")
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(conf).rename(draft, target, options)

    def recall(self, key: str) -> dict | None:
        """The record stored under ``key``, or ``None``."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.namespace}/_records/{key}.json")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _record_table(self, layer: str, table: str, schema: T.StructType, path: str,
                      partition_by: Sequence[str] | None = None, places: dict[str, str] | None = None,
                      details: dict | None = None) -> None:
        self.record(
            f"{layer}.{table}",
            {"schema": schema.jsonValue(), "path": path, "partition_by": list(partition_by or []), "places": places}
            | (details or {}),
        )

    # ----------------------------------------------------------- publications
    def draft(self, publication: str, table: str, df: DataFrame) -> dict[str, dict]:
        """Write a table of a publication aside; nobody reads it until it is published."""
        path = f"{self.root}/{self.namespace}/_published/{_check_name(publication)}/{_check_name(table)}/{_version_tag()}"
        df.write.parquet(path)
        return {table: {"path": path, "schema": df.schema.jsonValue()}}

    def read_draft(self, draft: dict[str, dict], table: str) -> DataFrame:
        known = draft[table]
        return self.spark.read.schema(T.StructType.fromJson(known["schema"])).parquet(known["path"])

    def publish(self, publication: str, draft: dict[str, dict]) -> None:
        """Publish all tables of a draft together: one record names them, and replacing it is one step."""
        self.record(f"published.{publication}", draft)

    def published(self, publication: str, table: str) -> DataFrame:
        """The table as last published with the others; later publications do not change what was read."""
        return self.read_draft(self.recall(f"published.{publication}"), table)

    def read(self, layer: str, table: str) -> DataFrame:
        """The table's current content.  One stored by key is read by its record, so a merge is seen whole or not at all."""
        self.exists(layer, table)
        known = self.recall(f"{layer}.{table}")
        if known is not None and "buckets" in known:
            return self.read_version(known)
        return self.spark.table(self.name(layer, table))

    def read_version(self, known: dict, buckets: Iterable[int] | None = None) -> DataFrame:
        """A version of a table stored by key, as its record described it; only some ``buckets`` if given.

        Rows added since the buckets were written count too: the latest row of each key is kept.
        """
        schema = T.StructType([f for f in T.StructType.fromJson(known["schema"]) if f.name not in known["partition_by"]])
        wanted = None if buckets is None else {str(b) for b in buckets}
        places = [place for b, place in known["places"].items() if wanted is None or b in wanted]
        added = known.get("added") or []
        if not places and not added:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*places, *added)
        return keep_latest(rows, known["keys"]) if added else rows

    def location(self, layer: str, table: str) -> str:
        """The folder the table currently points at."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def snapshot(self, layer: str, table: str) -> DataFrame:
        """The table's current version, pinned: later replaces do not change it."""
        known = self.recall(f"{layer}.{table}")
        if known is not None and "buckets" in known:
            return self.read_version(known)
        return self.spark.read.schema(self.read(layer, table).schema).parquet(self.location(layer, table))

    def checkpoint_folder(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/_checkpoints/{_check_name(name)}"

    # ----------------------------------------------------------------- writes
    def append(self, df: DataFrame, layer: str, table: str, evolve: bool = False) -> str:
        """Append rows, creating the layer and the table on first write.

        Columns are matched by name.  With ``evolve`` a batch may bring new
        columns: they are added to the table (last, in batch order), existing
        files read them as null and nothing is rewritten.  Columns the batch
        lacks are written as null.  A type conflict raises.
        """
        self.ensure_layer(layer)
        name = self.name(layer, table)
        if not self.exists(layer, table):
            (df.write.format("parquet").mode("append")
               .option("path", self.folder(layer, table) + "/data").saveAsTable(name))
            self._record_table(layer, table, self.spark.table(name).schema, self.folder(layer, table) + "/data")
            return name
        target = self.spark.table(name).schema
        aligned = align_to_schema(df, target, evolve=evolve)
        added = [f for f in aligned.schema.fields[len(target.fields):]]
        if added:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
            self._record_table(layer, table, self.spark.table(name).schema, self.location(layer, table))
        aligned.write.insertInto(name)
        return name

    def replace(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] | None = None,
        details: dict | None = None,
    ) -> str:
        """Replace a table's whole content with ``df`` (creating it if absent).

        ``df`` may read the table being replaced: the new content is written to
        a fresh version folder before the catalog is repointed.  A changed
        schema re-registers the table; the old files are left untouched.
        ``details`` are kept in the table's record.
        """
        self.ensure_layer(layer)
        name = self.name(layer, table)
        path = f"{self.folder(layer, table)}/{_version_tag()}"
        if partition_by:
            df = df.hint("rebalance", *map(F.col, partition_by))
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        known = self.exists(layer, table)
        writer.save(path)
        places = self._places(path, partition_by[0]) if partition_by and len(partition_by) == 1 else None
        # From here on the new version counts, even if the catalog is never told.
        self._record_table(layer, table, df.schema, path, partition_by, places, details)
        if not known or partition_by:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self._register(name, df.schema, path, partition_by, places)
            return name
        current = self.spark.table(name).schema
        if [(f.name, f.dataType) for f in current.fields] != [
            (f.name, f.dataType) for f in df.schema.fields
        ]:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self._register(name, df.schema, path)
        else:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(path)}")
        self.spark.catalog.refreshTable(name)
        return name

    def replace_as(self, layer: str, table: str, sql: str, **frames: DataFrame) -> str:
        """Create or replace a table from a SQL query.

        ``frames`` are DataFrames the query names as ``{name}``.
        """
        return self.replace(self.spark.sql(sql, **frames), layer, table)

    def reset(self, layer: str, table: str, schema: T.StructType) -> str:
        """Leave the table existing, empty, with exactly ``schema``."""
        empty = self.spark.createDataFrame([], schema)
        return self.replace(empty, layer, table)

    def _register(self, name: str, schema: T.StructType, path: str,
                  partition_by: Sequence[str] | None = None, places: dict[str, str] | None = None) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ""
        if partition_by:
            parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet{parts} "
            f"LOCATION {_sql_literal(path)}"
        )
        if partition_by and len(partition_by) == 1:
            if places:
                adds = " ".join(
                    f"PARTITION (`{partition_by[0]}` = {_sql_literal(v)}) LOCATION {_sql_literal(place)}"
                    for v, place in places.items()
                )
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {adds}")
        elif partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {name}")

    def refresh_partitions(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_column: str,
        changed: Iterable,
        details: dict | None = None,
    ) -> str:
        """Rewrite only the partitions listed in ``changed``.

        ``df`` holds the new rows of exactly those partitions.  They are written
        once, partitioned, into a new version folder; each changed partition is
        then dropped from the catalog and, if it still has rows, re-added at its
        new folder.  Unchanged partitions are not touched.  ``details`` replace those
        in the table's record.
        """
        name = self.name(layer, table)
        changed = sorted(set(changed))
        if not changed:
            return name
        path = f"{self.folder(layer, table)}/{_version_tag()}"
        # Rows of one value are brought together, a large value split over tasks,
        # instead of every task writing a small file into every partition.
        (df.hint("rebalance", F.col(partition_column)).write.format("parquet")
           .partitionBy(partition_column).save(path))
        written = self._places(path, partition_column)
        known = self.recall(f"{layer}.{table}")
        kept = {v: place for v, place in known["places"].items() if v not in set(map(str, changed))}
        self.record(f"{layer}.{table}", known | {"places": kept | written} | (details or {}))
        specs = ", ".join(
            f"PARTITION (`{partition_column}` = {_sql_literal(v)})" for v in changed
        )
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
        adds = " ".join(
            f"PARTITION (`{partition_column}` = {_sql_literal(v)}) "
            f"LOCATION {_sql_literal(written[str(v)])}"
            for v in changed if str(v) in written
        )
        if adds:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {adds}")
        self.spark.catalog.refreshTable(name)
        return name

    def _places(self, path: str, column: str) -> dict[str, str]:
        """Value -> folder of the ``column=value`` folders under ``path`` (one listing)."""
        sc = self.spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
        prefix = f"{column}="
        names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
        return {_unescape(n[len(prefix):]): f"{path}/{n}" for n in names if n.startswith(prefix)}

    def publish_view(self, layer: str, view: str, query: str) -> str:
        """Create or replace a view, which reads its tables' current content."""
        self.ensure_layer(layer)
        name = self.name(layer, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return name


def _unescape(text: str) -> str:
    """Undo the %XX escaping Spark applies to partition folder names."""
    from urllib.parse import unquote

    return unquote(text)


def align_to_schema(df: DataFrame, target: T.StructType, evolve: bool = False) -> DataFrame:
    """Project ``df`` onto ``target``'s columns by case-insensitive name.

    Missing columns become typed nulls.  Extra columns raise unless ``evolve``,
    in which case they follow the target's columns.  A column whose type differs
    from the target's raises.
    """
    incoming = {f.name.lower(): f for f in df.schema.fields}
    if len(incoming) != len(df.schema.fields):
        raise ValueError("batch has columns whose names differ only in case")
    cols = []
    for field in target.fields:
        src = incoming.pop(field.name.lower(), None)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif src.dataType.simpleString() != field.dataType.simpleString():
            raise TypeError(
                f"column {field.name}: batch type {src.dataType.simpleString()} "
                f"conflicts with table type {field.dataType.simpleString()}"
            )
        else:
            cols.append(F.col(f"`{src.name}`").alias(field.name))
    extra = [f for f in df.schema.fields if f.name.lower() in incoming]
    if extra and not evolve:
        raise ValueError(f"batch brings new columns {[f.name for f in extra]}; pass evolve=True")
    cols.extend(F.col(f"`{f.name}`") for f in extra)
    return df.select(*cols)
