"""Versioned Parquet tables in the Spark catalog, with atomic overwrites.

``saveAsTable`` in overwrite mode drops a table before writing its replacement. This module writes
to a new directory and then points the table, or one of its partitions, at that directory. Release
records stored alongside the data let a session without a metastore rediscover the tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tractwise.errors import DataQualityError
from tractwise.sources import filesystem, scratch
from tractwise.sources.open_files import raised_open_file_limit
from tractwise.sources.releases import ReleaseStore

_VERSION_PROPERTY = "tractwise.release"
# Maximum open Parquet files per task. Each buffers a dictionary and a page for every column.
MAX_OPEN_PARTITIONS = 32
# Divide Parquet's default buffer sizes for a single file among all the open files.
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": 128 * 2**20 // MAX_OPEN_PARTITIONS,
    "parquet.page.size": 2**20 // MAX_OPEN_PARTITIONS,
    "parquet.dictionary.page.size": 2**20 // MAX_OPEN_PARTITIONS,
}


@dataclass(frozen=True)
class TableVersion:
    """Schema, data locations and writer-supplied metadata (``notes``) of one table version.

    ``partitions`` maps the slash-joined values of ``partition_columns`` to a directory.
    """

    columns: str
    location: str
    partition_columns: list[str] = field(default_factory=list)
    partitions: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def can_become(self, other: TableVersion) -> bool:
        """Return whether switching to ``other`` only requires setting or adding locations."""
        return (
            self.columns == other.columns
            and self.partition_columns == other.partition_columns
            and self.partitions.keys() <= other.partitions.keys()
        )


class Warehouse:
    """Manages the tables of one catalog database, stored under a root directory, and their views.

    In SQL, tables are named ``<database>.<name>``. Views are session-scoped and named
    ``<database>_<name>``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "tractwise"):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.database = database
        self._registered: dict[str, int] = {}
        self._written: dict[str, list[str]] = {}
        self._views: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_literal(self.root)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage, for tables needed only during this run."""
        warehouse = cls(
            spark, scratch.new_folder(spark), f"tractwise_{uuid.uuid4().hex[:12]}"
        )
        scratch.register_cleanup(
            lambda: spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        )
        return warehouse

    def read(self, name: str) -> DataFrame:
        """Read a view or the current version of a table."""
        return self.spark.table(self._resolve(name))

    def exists(self, name: str) -> bool:
        """Return whether a table with this name has been published."""
        return self.releases(name).latest_number() > 0

    def kind(self, name: str) -> str:
        """Return the catalog object type: 'view' or 'table'."""
        return (
            "view"
            if self.spark.catalog.getTable(self._resolve(name)).isTemporary
            else "table"
        )

    def notes(self, name: str) -> dict:
        """Return the current version's notes, or an empty dict if the table does not exist."""
        return self._current(name).notes if self.exists(name) else {}

    def releases(self, name: str) -> ReleaseStore:
        """Return the release store for a table or any other output under the warehouse root."""
        return ReleaseStore(self.spark, f"{self.root}/{name}")

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for files to be published as part of the table."""
        return self.releases(name).new_folder()

    def publish_view(
        self, name: str, build_view: Callable[..., DataFrame], *tables: str
    ) -> DataFrame:
        """Create or replace a view of ``build_view`` over ``tables``, refreshed as they change."""
        build_view(*map(self.read, tables)).createOrReplaceTempView(self._view(name))
        self._views[name] = build_view, tables
        return self.spark.table(self._view(name))

    def link(self, name: str, location: str, schema_ddl: str) -> DataFrame:
        """Publish existing Parquet files as a table without copying them."""
        location = filesystem.qualify_path(self.spark, location)
        return self._publish(name, TableVersion(schema_ddl, location))

    def replace(self, name: str, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from the table itself.

        ``notes`` are committed atomically with the data, so a job can track exactly which
        input it has processed.
        """
        output_dir = self.new_folder(name)
        df.write.parquet(output_dir)
        table = self._publish(
            name, TableVersion(get_schema_ddl(df), output_dir, notes=notes or {})
        )
        self._written.setdefault(name, []).append(output_dir)
        return table

    def expire(self, name: str, retain_last: int) -> None:
        """Delete all but the latest ``retain_last`` versions this instance wrote by ``replace``."""
        version_dirs = self._written.get(name, [])
        while len(version_dirs) > max(retain_last, 1):
            fs, path = filesystem.resolve_path(self.spark, version_dirs.pop(0))
            fs.delete(path, True)

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, even_if_empty: Iterable = ()
    ) -> DataFrame:
        """Atomically overwrite the partitions in ``df`` or ``even_if_empty``, keeping the others.

        Values of ``column`` must be safe for directory names: letters, digits and hyphens.
        """
        output_dir = self.new_folder(name)
        df.write.partitionBy(column).parquet(output_dir)
        partition_dirs = {
            (str(value),): f"{output_dir}/{column}={value}" for value in even_if_empty
        }
        partition_dirs.update(
            filesystem.list_partition_dirs(self.spark, output_dir, column)
        )
        return self.link_partitions(name, partition_dirs, get_schema_ddl(df), [column])

    def write_partitions(
        self, name: str, df: DataFrame, *columns: str
    ) -> dict[tuple, str]:
        """Stage ``df`` for ``link_partitions`` and return directories keyed by partition values."""
        output_dir = self.new_folder(name)
        df.write.partitionBy(*columns).parquet(output_dir)
        return filesystem.list_partition_dirs(self.spark, output_dir, *columns)

    def write_few_partitions(
        self, name: str, df: DataFrame, *columns: str
    ) -> dict[tuple, str]:
        """Like ``write_partitions`` without a sort, for up to ``MAX_OPEN_PARTITIONS`` partitions."""
        output_dir = self.new_folder(name)
        with raised_open_file_limit(df.sparkSession):
            df.write.options(**_PARQUET_BUFFER_OPTIONS).partitionBy(*columns).parquet(
                output_dir
            )
        return filesystem.list_partition_dirs(self.spark, output_dir, *columns)

    def link_partitions(
        self,
        name: str,
        partition_dirs: Mapping[tuple, str],
        schema_ddl: str,
        partition_by: Sequence[str],
        drop: Callable[..., bool] = lambda *values: False,
    ) -> DataFrame:
        """Atomically point the given partitions at existing files.

        Other partitions are kept unless ``drop`` returns true for their values, passed as strings.
        """
        partitions = {}
        if self.exists(name):
            current = self._current(name)
            partitions = {
                k: v for k, v in current.partitions.items() if not drop(*k.split("/"))
            }
            if current.partition_columns != list(partition_by):
                raise ValueError(
                    f"table {name} is not partitioned by {', '.join(partition_by)}"
                )
        partitions.update(
            {"/".join(values): path for values, path in partition_dirs.items()}
        )
        version = TableVersion(
            schema_ddl, f"{self.root}/{name}", list(partition_by), partitions
        )
        return self._publish(name, version)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table written by ``replace``. The schemas must match exactly.

        Unlike the other writes, this modifies the current version in place and is not idempotent.
        """
        expected_dtypes = self.read(name).dtypes
        if df.dtypes != expected_dtypes:
            raise DataQualityError(
                f"table {name} has columns {expected_dtypes}, not {df.dtypes}"
            )
        if not self._current(name).location.startswith(f"{self.root}/{name}/"):
            raise ValueError(
                f"table {name} is partitioned or its files belong to someone else"
            )
        df.write.insertInto(self._table(name))
        self._refresh_views_of(name)
        return self.read(name)

    @contextmanager
    def external_table(
        self, name: str, location: str, schema_ddl: str
    ) -> Iterator[DataFrame]:
        """Register all Parquet files under a directory as a table until exit. Files are kept."""
        table = self._table(name)
        version = TableVersion(
            schema_ddl, filesystem.qualify_path(self.spark, location)
        )
        self._create(table, version, "OPTIONS (recursiveFileLookup true)")
        try:
            yield self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _view(self, name: str) -> str:
        return f"{self.database}_{name}"

    def _current(self, name: str) -> TableVersion:
        return TableVersion(**self.releases(name).current())

    def _resolve(self, name: str) -> str:
        if self.spark.catalog.tableExists(self._view(name)):
            return self._view(name)
        version_number = self.releases(name).latest_number()
        if not version_number:
            raise FileNotFoundError(f"no table or view {name} in {self.root}")
        return self._register(name, version_number)

    def _publish(self, name: str, version: TableVersion) -> DataFrame:
        version_number = self.releases(name).publish(asdict(version))
        table = self._register(name, version_number)
        self._refresh_views_of(name)
        return self.spark.table(table)

    def _refresh_views_of(self, table: str) -> None:
        """Recreate dependent views, since DataFrame-backed views would keep reading stale files."""
        for view, (build_view, tables) in self._views.items():
            if table in tables:
                self.publish_view(view, build_view, *tables)

    def _register(self, name: str, version_number: int) -> str:
        """Sync the catalog entry to a version, even if a previous sync was interrupted."""
        table = self._table(name)
        if self._registered.get(name) != version_number:
            registered_number = self._registered_number(table)
            if registered_number != version_number:
                self._switch_version(name, registered_number, version_number)
            self._registered[name] = version_number
        return table

    def _switch_version(self, name: str, old_number: int, new_number: int) -> None:
        table = self._table(name)
        releases = self.releases(name)
        new = TableVersion(**releases.record(new_number))
        old = TableVersion(**releases.record(old_number)) if old_number else None
        if old and old.can_become(new):
            self._move(table, old, new)
        else:
            self._create(table, new)
        version_tag = _quote_sql_literal(f"{new_number} {self.root}")
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = {version_tag})"
        )

    def _registered_number(self, table: str) -> int:
        if not self.spark.catalog.tableExists(table):
            return 0
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        version_number, _, root = properties.get(_VERSION_PROPERTY, "").partition(" ")
        return int(version_number) if root == self.root else 0

    def _create(self, table: str, version: TableVersion, options: str = "") -> None:
        catalog = self.spark.catalog
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} belongs to someone else; dropping it would lose data"
                )
            self.spark.sql(f"DROP TABLE {table}")
        quoted_columns = ", ".join(
            f"`{column}`" for column in version.partition_columns
        )
        partition_clause = (
            f"PARTITIONED BY ({quoted_columns})" if quoted_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({version.columns}) USING parquet {options} {partition_clause} "
            f"LOCATION {_quote_sql_literal(version.location)}"
        )
        self._add_partitions(table, version.partition_columns, version.partitions)

    def _move(self, table: str, old: TableVersion, new: TableVersion) -> None:
        if new.location != old.location:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_sql_literal(new.location)}"
            )
        added_partitions = {}
        for partition_key, path in new.partitions.items():
            if partition_key not in old.partitions:
                added_partitions[partition_key] = path
            elif path != old.partitions[partition_key]:
                partition_spec = _format_partition_spec(
                    new.partition_columns, partition_key
                )
                self.spark.sql(
                    f"ALTER TABLE {table} {partition_spec} SET LOCATION {_quote_sql_literal(path)}"
                )
        self._add_partitions(table, new.partition_columns, added_partitions)

    def _add_partitions(
        self, table: str, columns: list[str], partition_dirs: Mapping[str, str]
    ) -> None:
        if partition_dirs:
            clauses = [
                f"{_format_partition_spec(columns, partition_key)} LOCATION {_quote_sql_literal(path)}"
                for partition_key, path in partition_dirs.items()
            ]
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")


def get_schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def _format_partition_spec(columns: list[str], partition_key: str) -> str:
    pairs = zip(columns, partition_key.split("/"), strict=True)
    return f"PARTITION ({', '.join(f'`{column}` = {_quote_sql_literal(value)}' for column, value in pairs)})"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
