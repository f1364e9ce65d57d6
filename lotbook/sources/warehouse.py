"""Plain Parquet tables organized in layers under one root. Files are never modified or deleted.

    <layer>/<name>/v000002/load_id=000000007/month=2024-06-01/part-....parquet
    <layer>/<name>/v000002/load_id=000000007/_PUBLISHED

Replacing a table creates a new version directory, and appending adds a `load_id` partition to the current one.
A load is committed by a small marker file, which is written last. Readers scan the version directory with a
filter on `load_id`, so Spark handles partition discovery and pruning, and an interrupted job is safe to rerun.
"""

import functools
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from lotbook.concurrency import run_concurrently
from lotbook.functions.parsing import quoted, text_literal
from lotbook.schemas import is_inferred
from lotbook.sources import sql_catalog
from lotbook.sources.frames import create_empty_df
from lotbook.sources.storage import Folder, literal_path

COMPRESSION = "zstd"
LOAD_ID = "load_id"
PUBLISHED_MARKER = "_PUBLISHED"
NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentModificationError(RuntimeError):
    """Raised when publishing would discard another job's concurrent commit to the same table."""


@dataclass(frozen=True)
class Relation:
    """A table or view stored as `layer.name`. Version 0 means that it has not been written yet."""

    name: str
    version: int = field(default=0, kw_only=True)
    load_id: int = field(default=0, kw_only=True)

    @property
    def version_folder(self) -> str:
        return f"{self.name.replace('.', '/')}/v{self.version:06d}"

    @property
    def load_folder(self) -> str:
        return f"{self.version_folder}/{LOAD_ID}={self.load_id:09d}"


@dataclass(frozen=True)
class Table(Relation):
    """A table snapshot as of one load, as recorded in that load's commit marker.

    `abandoned` lists earlier loads that were never published. `rewritten` maps values of the `partitioned_by`
    column to the load that last overwrote that partition. `inherited` is the path of external Parquet data that
    provides the table's initial rows. `notes` holds job-specific metadata, such as streaming progress.

    `computed` maps virtual columns to the SQL expressions that derive them on read. They are not stored;
    `operands` are the extra inputs they need beyond `schema`, which are stored but hidden from readers.
    """

    schema: StructType
    partitioned_by: str | None = None
    abandoned: Sequence[int] = field(default_factory=list)
    rewritten: Mapping[str, int] = field(default_factory=dict)
    inherited: str | None = None
    notes: Mapping[str, object] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)
    operands: StructType = field(default_factory=StructType)
    kind = "table"

    @property
    def as_filed(self) -> "Table":
        """This snapshot with the physical schema of its data files."""
        stored_columns = [
            column for column in self.schema if column.name not in self.computed
        ]
        return replace(
            self,
            schema=StructType([*stored_columns, *self.operands]),
            computed={},
            operands=StructType(),
        )

    @property
    def counting_loads(self) -> str:
        """The SQL partition filter that selects this snapshot's rows from its version directory."""
        conditions = [f"{LOAD_ID} <= {self.load_id}"]
        if self.abandoned:
            conditions.append(
                f"{LOAD_ID} NOT IN ({', '.join(map(str, self.abandoned))})"
            )
        if self.rewritten:
            map_entries = ", ".join(
                f"{text_literal(label)}, {load_id}"
                for label, load_id in self.rewritten.items()
            )
            label_expr = f"coalesce(CAST({self.partitioned_by} AS STRING), '{NULL_PARTITION_LABEL}')"
            conditions.append(
                f"{LOAD_ID} >= coalesce(map({map_entries})[{label_expr}], 0)"
            )
        return " AND ".join(conditions)

    def value_of(self, column: str) -> str:
        """Return the SQL expression for a column in terms of the physical schema."""
        return self.computed.get(column, quoted(column))

    def continues(self, previous: Relation) -> bool:
        """Return whether this snapshot has the same version as `previous` and includes its load."""
        is_included = (
            previous.load_id <= self.load_id and previous.load_id not in self.abandoned
        )
        return previous.version == self.version and is_included

    def noting(self, **notes: object) -> "Table":
        return replace(self, notes={**self.notes, **notes})


@dataclass(frozen=True)
class View(Relation):
    """A SQL query whose `{placeholders}` are mapped to relation names by `inputs`."""

    sql: str
    inputs: Mapping[str, str]
    kind = "view"


class Warehouse:
    """Reads and writes the relations stored under `root`. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def find(self, name: str) -> Table | View | None:
        """Return the latest published snapshot of a relation, or None if there is none."""
        for version_dir in self.folder.descending(f"{name.replace('.', '/')}/v[0-9]*"):
            for load_dir in self.folder.descending(f"{version_dir}/{LOAD_ID}=*"):
                if relation := self.published_in(load_dir):
                    return relation
        return None

    def published_in(self, load_dir: str) -> Table | View | None:
        """Return the snapshot for a load directory, or None if the load was not published."""
        marker = self._marker(load_dir)
        commit_dir = marker and marker.pop("together_with")
        if not marker or commit_dir != load_dir and not self._marker(commit_dir):
            return None
        if "sql" in marker:
            return View(**marker)
        schemas = {
            key: StructType.fromJson(marker[key])
            for key in ("schema", "operands")
            if key in marker
        }
        return Table(**marker | schemas)

    def relations(self) -> dict[str, Table | View]:
        """Return all published relations, keyed by name."""
        snapshots = (
            self.find(relation_dir.replace("/", "."))
            for relation_dir in self.folder.matching("[^_]*/*")
        )
        return {relation.name: relation for relation in snapshots if relation}

    def table(
        self,
        name: str,
        default_schema: StructType | None = None,
        partitioned_by: str | None = None,
    ) -> Table:
        """Return a published table, or an empty one if it is missing and `default_schema` is given."""
        relation = self.find(name)
        if isinstance(relation, Table):
            return relation
        if relation or default_schema is None:
            raise LookupError(f"{self.folder.root} has no table {name}")
        return Table(name, default_schema, partitioned_by)

    def read(
        self, relation: str | Table | View, since: Table | None = None
    ) -> DataFrame:
        """Read a relation. If `since` is an earlier snapshot of the table, read only the rows written after it."""
        if isinstance(relation, str):
            relation = self.find(relation) or self.table(relation)
        if isinstance(relation, View):
            return self.spark.sql(
                relation.sql,
                **{alias: self.read(name) for alias, name in relation.inputs.items()},
            )
        if relation.computed:
            column_exprs = (
                f"{relation.value_of(name)} AS {quoted(name)}"
                for name in relation.schema.names
            )
            return self.read(relation.as_filed, since).selectExpr(*column_exprs)
        is_incremental = since is not None and relation.continues(since)
        since_load_id = since.load_id if is_incremental else 0
        dfs = []
        if relation.inherited and not is_incremental:
            dfs.append(
                self.spark.read.schema(relation.schema).parquet(
                    literal_path(relation.inherited)
                )
            )
        if relation.load_id > since_load_id:
            reader = self.spark.read.schema(
                StructType([*relation.schema, StructField(LOAD_ID, LongType())])
            )
            loads_df = reader.parquet(
                literal_path(self.folder.path(relation.version_folder))
            )
            visible_df = loads_df.filter(
                f"{LOAD_ID} > {since_load_id} AND {relation.counting_loads}"
            )
            dfs.append(visible_df.select(*map(quoted, relation.schema.names)))
        if not dfs:
            return create_empty_df(self.spark, relation.schema)
        return dfs[0].union(dfs[1]) if len(dfs) > 1 else dfs[0]

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if it does not exist yet."""
        return self.read(self.table(name, schema))

    def draft(
        self,
        name: str,
        df: DataFrame,
        onto: Table | None = None,
        replacing: Collection = (),
    ) -> Table:
        """Stage rows without publishing them, either as a new table version or as a load appended to `onto`.

        Once published, the load overwrites the partitions whose values are listed in `replacing`.
        """
        table = self._next_load(onto or Table(name, df.schema))
        writer = df.drop(*table.computed).write
        writer.parquet(
            self.folder.path(table.load_folder),
            partitionBy=table.partitioned_by,
            compression=COMPRESSION,
        )
        return _mark_partitions_rewritten(table, replacing)

    def draft_partitions(
        self, onto: Table, partitions: Mapping[object, DataFrame]
    ) -> Table:
        """Stage an overwrite of date or numeric partitions from one DataFrame each, which avoids a sort."""
        table = self._next_load(onto)
        self.folder.create_folder(table.load_folder)

        def write_partition(value: object, df: DataFrame) -> None:
            path = self.folder.path(
                f"{table.load_folder}/{table.partitioned_by}={_partition_label(value)}"
            )
            df.drop(table.partitioned_by, *table.computed).write.parquet(
                path, compression=COMPRESSION
            )

        run_concurrently(
            self.spark,
            *(
                functools.partial(write_partition, *partition)
                for partition in partitions.items()
            ),
        )
        return _mark_partitions_rewritten(table, partitions)

    def publish(self, *relations: Table | View) -> None:
        """Commit the relations atomically: no marker takes effect until the last one is written."""
        relations = [
            relation if self._is_draft(relation) else self._next_load(relation)
            for relation in relations
        ]
        for relation in relations:
            self.folder.create_folder(relation.load_folder)
            current = self.find(relation.name)
            if (
                current
                and current.version >= relation.version
                and not relation.continues(current)
            ):
                raise ConcurrentModificationError(
                    f"another job has changed {relation.name}; run this one again"
                )
        for relation in relations:
            marker = vars(relation) | {"together_with": relations[-1].load_folder}
            self.folder.write_text(
                f"{relation.load_folder}/{PUBLISHED_MARKER}",
                json.dumps(marker, default=StructType.jsonValue),
            )
        with sql_catalog.CATALOG_LOCK:
            names = [relation.name for relation in relations]
            self.attach(
                [
                    name
                    for name in names
                    if sql_catalog.is_warehouse_view(self.spark, name, self.folder.root)
                ]
            )

    def store(
        self, name: str, df: DataFrame, partitioned_by: str | None = None
    ) -> DataFrame:
        """Replace a table with `df` and read back the stored rows."""
        table = self.draft(name, df, Table(name, df.schema, partitioned_by))
        self.publish(table)
        return self.read(table)

    def create_if_absent(self, *tables: Table) -> None:
        """Publish the tables that do not exist yet."""
        if missing_tables := [table for table in tables if not self.find(table.name)]:
            self.publish(*missing_tables)

    def attach(self, names: Collection[str]) -> None:
        """Register relations as `layer.name` views in the Spark catalog. Each later publish refreshes them."""
        with sql_catalog.CATALOG_LOCK:
            for relation in sorted(
                filter(None, map(self.find, names)), key=lambda relation: relation.kind
            ):
                sql_catalog.register_view(
                    self.spark,
                    relation.name,
                    self._query_for(relation),
                    self.folder.root,
                )

    def sql(self, text: str, parameters: Mapping | list | None = None) -> DataFrame:
        """Run SQL against the published relations, binding `parameters` to its `:name` or `?` placeholders."""
        with sql_catalog.CATALOG_LOCK:
            self.attach(self.relations())
            return self.spark.sql(text, args=parameters)

    def _next_load(self, base: Table | View) -> Table | View:
        """Advance `base` to an unused load directory. Directories left by interrupted jobs are never reused."""
        if not base.version:
            return replace(
                base,
                version=self._last_number(f"{base.name.replace('.', '/')}/v") + 1,
                load_id=1,
            )
        load_id = self._last_number(f"{base.version_folder}/{LOAD_ID}=") + 1
        return replace(
            base,
            load_id=load_id,
            abandoned=[*base.abandoned, *range(base.load_id + 1, load_id)],
        )

    def _last_number(self, prefix: str) -> int:
        return int(
            next(self.folder.descending(f"{prefix}[0-9]*"), "0").removeprefix(prefix)
        )

    def _is_draft(self, relation: Relation) -> bool:
        return relation.version > 0 and not self.folder.exists(
            f"{relation.load_folder}/{PUBLISHED_MARKER}"
        )

    def _marker(self, load_dir: str) -> dict | None:
        marker_path = f"{load_dir}/{PUBLISHED_MARKER}"
        try:
            return (
                json.loads(self.folder.read_text(marker_path))
                if self.folder.exists(marker_path)
                else None
            )
        except (
            json.JSONDecodeError
        ):  # Partially written marker from an interrupted job.
            return None

    def _query_for(self, relation: Table | View) -> str:
        if isinstance(relation, View):
            return relation.sql.format(
                **{
                    alias: sql_catalog.quote_table_name(name)
                    for alias, name in relation.inputs.items()
                }
            )
        column_types = {
            quoted(column.name): column.dataType.simpleString()
            for column in relation.schema
        }
        value_exprs = {
            quoted(name): relation.value_of(name) for name in relation.schema.names
        }
        select_list = ", ".join(
            f"CAST({value_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        filters_by_path = {relation.inherited: "true"} if relation.inherited else {}
        if any(self.folder.descending(f"{relation.version_folder}/*/[^_]*")):
            filters_by_path[self.folder.path(relation.version_folder)] = (
                relation.counting_loads
            )
        # Only inferred schemas need merging, as they can gain columns that older files lack.
        options = f"WITH (mergeSchema = {is_inferred(relation.schema)})"
        scans = [
            f"SELECT {select_list} FROM parquet.{quoted(literal_path(path))} {options} WHERE {partition_filter}"
            for path, partition_filter in filters_by_path.items()
        ]
        empty_query = f"SELECT {', '.join(f'CAST(NULL AS {data_type}) AS {name}' for name, data_type in column_types.items())} WHERE false"
        return " UNION ALL ".join(scans) or empty_query


def _partition_label(value: object) -> str:
    return NULL_PARTITION_LABEL if value is None else str(value)


def _mark_partitions_rewritten(table: Table, partition_values: Collection) -> Table:
    return replace(
        table,
        rewritten={
            **table.rewritten,
            **dict.fromkeys(map(_partition_label, partition_values), table.load_id),
        },
    )
