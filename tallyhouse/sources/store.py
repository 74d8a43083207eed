"""Atomic commits across multiple Parquet tables.

Plain Parquet has no transactions, but a checkout changes nine tables at once and readers must never
see a partial update. Jobs therefore only write new folders, then register them in a small versioned
manifest. A job that stops before that has no visible effect, and no files are overwritten or deleted.
Appends and upserts write only the affected rows, regardless of table size.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import map_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import (
    CORE_TABLES,
    DERIVED_TABLES,
    SCHEMAS,
    WIDENED_COLUMNS,
    get_primary_key,
)

COMMITS_DIR = "_commits"
MANIFEST_PATH_TEMPLATE = COMMITS_DIR + "/{:010d}.json"

# Metadata columns on appended and patched rows: the number of older folders, and a delete flag.
LAYER_COLUMN = "_layer"
TOMBSTONE_COLUMN = "_deleted"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {column.dataType.simpleString()}) `{column.name}`"
        for column in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


@dataclass(frozen=True)
class Write:
    """A write to one table within a commit. ``upsert`` and ``delete`` require one row per key."""

    mode: Literal["replace", "append", "upsert", "delete"]
    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Staged:
    """A write whose files exist but are not yet referenced by a manifest."""

    mode: str
    table: str
    folder: str
    schema: StructType


@dataclass(frozen=True)
class TableFiles:
    """A table's data files. Rows in ``patches``, a subset of ``folders``, supersede older rows by key."""

    schema_json: str | None
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType | None:
        """A new copy of the table schema."""
        return (
            StructType.fromJson(json.loads(self.schema_json))
            if self.schema_json
            else None
        )

    def after(self, write: Staged) -> "TableFiles":
        """Return a new file listing with ``write`` added as the latest layer."""
        is_patch = write.mode in ("upsert", "delete")
        patches = [*self.patches, write.folder] if is_patch else self.patches
        return TableFiles(write.schema.json(), [*self.folders, write.folder], patches)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one store version. With ``starts_empty``, tables without files read as empty.

    ``commits`` counts this store's commits plus those of the store it was initialized from.
    """

    bases: list[str]
    starts_empty: bool = False
    commits: int = 0
    progress: dict[str, int] = field(default_factory=dict)
    tables: dict[str, TableFiles] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "Manifest":
        """Deserialize a manifest from JSON."""
        data = json.loads(text)
        tables = {
            name: TableFiles(**files) for name, files in data.pop("tables").items()
        }
        return cls(**data, tables=tables)


class TableStore:
    """The tables under ``root``, as of the latest commit when the store was opened.

    A table with no commits is read from ``<table>.parquet`` in ``root``, falling back to the folder
    the store was initialized from. Any folder of Parquet tables is therefore a valid store, and
    creating a store copies no data. Only one writer is supported at a time: a commit fails if
    another writer has committed since the store was opened.
    """

    def __init__(
        self, spark: SparkSession, root: str, start_from: str | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self.version = self._folder.last_in_sequence(MANIFEST_PATH_TEMPLATE)
        self._frames: dict[str, DataFrame] = {}
        if self.version:
            self._state = Manifest.parse(
                self._folder.read_text(MANIFEST_PATH_TEMPLATE.format(self.version))
            )
        elif start_from:
            base_manifest = TableStore(spark, start_from)._state
            self._state = replace(
                base_manifest, bases=[self.root, *base_manifest.bases], progress={}
            )
        else:
            self._state = Manifest(bases=[self.root])

    @property
    def commits(self) -> int:
        """The number of commits up to this version, including those inherited from the base store."""
        return self._state.commits

    def as_of(self, version: int) -> Self:
        """Return a snapshot at an earlier ``version``. Version 0 has only the plain Parquet tables."""
        snapshot = copy.copy(self)
        snapshot.version, snapshot._state, snapshot._frames = (
            version,
            replace(self._state, tables={}),
            {},
        )
        if version:
            snapshot._state = Manifest.parse(
                self._folder.read_text(MANIFEST_PATH_TEMPLATE.format(version))
            )
        return snapshot

    def with_rows(self, **tables: DataFrame) -> Self:
        """Return a view of the store with the named tables overridden by the given DataFrames."""
        view = copy.copy(self)
        view._frames = {**self._frames, **tables}
        return view

    def in_session(self, spark: SparkSession) -> Self:
        """Return a view of the store that reads using another Spark session's configuration."""
        view = copy.copy(self)
        view.spark, view._frames = spark, {}
        return view

    def size(self, table: str) -> int:
        """Return the total file size of ``table`` in bytes."""
        return sum(
            Folder(self.spark, folder).size() for folder in self.files(table).folders
        )

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the stream's last committed micro-batch, or -1 if there is none."""
        return self._state.progress.get(stream_name, -1)

    def plain_folder_of(self, table: str) -> str | None:
        """Return the first base folder containing ``<table>.parquet``, or None."""
        folders = (Folder(self.spark, base) for base in self._state.bases)
        return next(
            (folder.uri for folder in folders if folder.has(f"{table}.parquet")), None
        )

    def files(self, table: str) -> TableFiles:
        """Return the schema and data folders of ``table``. An unknown table has neither."""
        if table in self._state.tables:
            return self._state.tables[table]
        if table not in SCHEMAS:
            return TableFiles(None)
        if folder := self.plain_folder_of(table):
            return TableFiles(SCHEMAS[table].json(), [f"{folder}/{table}.parquet"])
        if table in DERIVED_TABLES or self._state.starts_empty:
            return TableFiles(SCHEMAS[table].json())
        raise FileNotFoundError(
            f"There is no {table}.parquet in {' or '.join(self._state.bases)}."
        )

    def written_tables(self) -> list[str]:
        """Return the names of the tables with committed writes."""
        return sorted(self._state.tables)

    def read(self, table: str) -> DataFrame:
        """Read ``table``. Later commits do not affect the returned DataFrame."""
        if table not in self._frames:
            self._frames[table] = self._current_rows(table)
        return self._frames[table]

    def read_part(self, table: str, predicate: Column) -> DataFrame:
        """Read rows matching ``predicate``, which must only use columns that are immutable per key.

        Unlike a filter on ``read``, the predicate is also pushed down to the scan for newer row versions.
        """
        return self._current_rows(table, predicate).filter(predicate)

    def commit(
        self, writes: Iterable[Write], progress: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit ``writes`` together with the batch IDs in ``progress``."""
        self.publish(self.stage_all(writes), progress)

    def stage(self, write: Write) -> Staged:
        """Write the data files for ``write`` without making them visible to readers."""
        folder = self._new_folder(write.table)
        if write.mode == "replace":
            conformed_df = output_df = self._conformed(write, SCHEMAS.get(write.table))
        else:
            files = self.files(write.table)
            conformed_df = self._conformed(write, files.schema)
            output_df = conformed_df.withColumns(
                {
                    LAYER_COLUMN: lit(len(files.folders)),
                    TOMBSTONE_COLUMN: lit(write.mode == "delete"),
                }
            )
        _cluster_by_order_id(output_df, write.table).write.parquet(folder)
        return Staged(write.mode, write.table, folder, conformed_df.schema.toNullable())

    def stage_all(self, writes: Iterable[Write]) -> list[Staged]:
        """Stage multiple writes concurrently."""
        return map_concurrently(self.spark, self.stage, writes)

    def preview(self, staged_writes: Iterable[Staged]) -> Self:
        """Return a view of the store with ``staged_writes`` applied, for deriving further writes."""
        view = copy.copy(self)
        tables = dict(self._state.tables)
        view._state, view._frames = replace(self._state, tables=tables), {}
        for write in staged_writes:
            base_files = (
                TableFiles(None) if write.mode == "replace" else view.files(write.table)
            )
            tables[write.table] = base_files.after(write)
        return view

    def publish(
        self, staged_writes: Iterable[Staged], progress: Mapping[str, int] | None = None
    ) -> None:
        """Atomically make staged writes visible to readers."""
        merged_progress = {**self._state.progress, **(progress or {})}
        self._advance(
            replace(self.preview(staged_writes)._state, progress=merged_progress)
        )

    def compact(self) -> list[str]:
        """Compact each multi-folder table into one folder and return the compacted table names."""
        if fragmented_tables := self._spread_over_more_than(1):
            self.commit(
                Write("replace", table, self._in_key_order(table))
                for table in fragmented_tables
            )
        return fragmented_tables

    def merge_recent(self, max_folders: int) -> None:
        """Compact the most recent folders of each table that has more than ``max_folders``.

        A folder is included only if it is at most twice the combined size of all newer folders. This
        keeps write amplification logarithmic and leaves most of the table untouched.
        """
        if fragmented_tables := self._spread_over_more_than(max(max_folders, 2)):
            merged = zip(
                fragmented_tables,
                map_concurrently(
                    self.spark, self._with_recent_merged, fragmented_tables
                ),
            )
            self._advance(
                replace(self._state, tables={**self._state.tables, **dict(merged)})
            )

    def unused_folders(self) -> list[str]:
        """List folders from older versions and aborted runs as candidates for a retention job.

        Readers of an older version, and stores initialized from this one, may still need them. Folders
        staged for the next commit are excluded.
        """
        unused = []
        for table, files in self._state.tables.items():
            for name in Folder(self.spark, f"{self.root}/{table}").names():
                folder = f"{self.root}/{table}/{name}"
                target_version = name.partition("-")[0]
                is_version_committed = (
                    target_version.isdigit() and int(target_version) <= self.version
                )
                if is_version_committed and folder not in files.folders:
                    unused.append(folder)
        return unused

    def _advance(self, manifest: Manifest) -> None:
        manifest = replace(manifest, commits=manifest.commits + 1)
        self._folder.publish_text(
            MANIFEST_PATH_TEMPLATE.format(self.version + 1),
            json.dumps(asdict(manifest)),
        )
        self.version, self._state, self._frames = self.version + 1, manifest, {}

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _spread_over_more_than(self, max_folders: int) -> list[str]:
        return [
            name
            for name, files in self._state.tables.items()
            if len(files.folders) > max_folders
        ]

    def _with_recent_merged(self, table: str) -> TableFiles:
        files = self.files(table)
        merged_folder = self._new_folder(table)
        sizes = [Folder(self.spark, path).size() for path in files.folders[1:]]
        merge_count = 2
        while merge_count < len(sizes) and sizes[-merge_count - 1] <= 2 * sum(
            sizes[-merge_count:]
        ):
            merge_count += 1
        older = files.folders[:-merge_count]
        recent = files.folders[-merge_count:]
        recent_patches = [path for path in files.patches if path in recent]
        merged_df = self._newest_versions(table, recent, recent_patches).withColumn(
            LAYER_COLUMN, lit(len(older))
        )
        _cluster_by_order_id(merged_df, table).write.parquet(merged_folder)
        patches = [path for path in files.patches if path in older] + (
            [merged_folder] if recent_patches else []
        )
        return TableFiles(files.schema_json, [*older, merged_folder], patches)

    def _in_key_order(self, table: str) -> DataFrame:
        """Read ``table``, sorted by primary key if patched, to enable data skipping on range scans."""
        df = self.read(table)
        return df.orderBy(get_primary_key(table)) if self.files(table).patches else df

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _current_rows(
        self, table: str, patch_filter: Column | str = "true"
    ) -> DataFrame:
        files = self.files(table)
        if files.schema is None:
            raise KeyError(f"{self.root} has no table {table!r}.")
        if not files.folders:
            return create_empty_df(self.spark, files.schema)
        if not files.patches:
            return self._scan(files.schema, files.folders)
        latest_df = self._newest_versions(
            table, files.folders, files.patches, patch_filter
        )
        return latest_df.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            files.schema.names
        )

    def _newest_versions(
        self,
        table: str,
        folders: list[str],
        patches: list[str],
        patch_filter: Column | str = "true",
    ) -> DataFrame:
        """Return the rows and tombstones in ``folders`` that are not superseded by ``patches``."""
        read_schema = (
            self.files(table)
            .schema.add(LAYER_COLUMN, "integer")
            .add(TOMBSTONE_COLUMN, "boolean")
        )
        df = self._scan(read_schema, folders)
        if len(folders) == 1 or not patches:
            return df
        primary_key = get_primary_key(table)
        patches_df = self._scan(read_schema, patches).filter(patch_filter)
        latest_layers_df = patches_df.groupBy(primary_key).agg(
            F.max(LAYER_COLUMN).alias("_newest")
        )
        is_current = col("_newest").isNull() | (col(LAYER_COLUMN) >= col("_newest"))
        return (
            lookup_join(df, latest_layers_df, primary_key)
            .filter(is_current)
            .select(read_schema.names)
        )

    def _conformed(self, write: Write, schema: StructType | None) -> DataFrame:
        """Align the rows to ``schema``, dropping extra columns and filling missing ones with nulls."""
        if schema is None:
            return write.rows
        projected_df = write.rows.select(
            [name for name in write.rows.columns if name in schema.names]
        )
        aligned_df = create_empty_df(self.spark, schema).unionByName(
            projected_df, allowMissingColumns=True
        )
        columns_to_widen = (
            WIDENED_COLUMNS.keys() & schema.names if write.table in CORE_TABLES else ()
        )
        return aligned_df.withColumns(
            {name: col(name).cast(WIDENED_COLUMNS[name]) for name in columns_to_widen}
        )


def _cluster_by_order_id(df: DataFrame, table: str) -> DataFrame:
    """Sort each partition of a declared table by ``order_id``, if present, to enable data skipping."""
    has_order_id = table in SCHEMAS and "order_id" in df.columns
    return df.sortWithinPartitions("order_id") if has_order_id else df
