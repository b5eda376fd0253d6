"""The target CDM: append-only Parquet tables, loaded in atomic batches.

    <table>/batch-000001-<id>/              data, with the batch number in column ``batch``
    removed/persons/batch-000002-<id>/      tombstones for persons whose earlier rows a load deleted
    removed/facts/batch-000002-<id>/        tombstones for their facts, used to filter out edges
    quarantine/<table>/batch-000001-<id>/   rejected rows, with a ``reason``
    loads/begun/000001.json                 write-ahead record of a load
    loads/committed/000001.json             commit record: the same, plus the directories written

Readers see only directories listed in a commit record and filter out tombstoned rows. Files are never
modified or deleted, so a delete writes only the affected ids until a compaction applies it.
"""

import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from casebridge.schemas import (
    CDM_TABLES,
    EDGE_TABLE,
    INT,
    LINKED_TABLES,
    LONG,
    PERSON_TABLES,
    TEXT,
)
from casebridge.sources.catalog import (
    CatalogViews,
    build_folder_glob,
    parquet_relation_sql,
    empty_relation_sql,
)
from casebridge.sources.filesystem import Journal, exists, list_names
from casebridge.sources.tables import PARQUET_WRITE_OPTIONS, LazyTables, Tables

_BATCH_FIELD = StructField("batch", INT)

TOMBSTONE_SCHEMAS = {
    "persons": StructType([_BATCH_FIELD, StructField("person_id", LONG)]),
    "facts": StructType(
        [StructField("domain_concept_id", INT), StructField("fact_id", LONG)]
    ),
}

# Limit broadcasts by row count: ids compress so well that file size is a poor estimate of memory use.
BROADCAST_IDS = 2**21

# A deleted person can be reloaded in a later batch, but fact ids are never reused.
_TOMBSTONE_FILTER_SQL = dict.fromkeys(
    PERSON_TABLES,
    """SELECT stored.* FROM {stored} AS stored
       ANTI JOIN {removed} AS gone ON stored.person_id = gone.person_id AND stored.batch < gone.batch""",
)
_TOMBSTONE_FILTER_SQL[
    EDGE_TABLE
] = """
    SELECT stored.* FROM {stored} AS stored
    ANTI JOIN {removed} AS a ON domain_concept_id_1 = a.domain_concept_id AND fact_id_1 = a.fact_id
    ANTI JOIN {removed} AS b ON domain_concept_id_2 = b.domain_concept_id AND fact_id_2 = b.fact_id"""


@dataclass(frozen=True)
class StagedTable:
    """Profile of one staging table as submitted. The id range covers accepted rows only."""

    path: str
    staged_rows: int
    rejected_rows: int
    first_id: int | None
    last_id: int | None
    checksum: int


@dataclass(frozen=True)
class StoredTable:
    """A load's output for one table: its location, row count and the table's new total row count."""

    folder: str
    quarantine_folder: str | None
    rows: int
    target_rows: int


@dataclass(frozen=True)
class Load:
    """Metadata record of one load.

    Attributes:
        batch: Batch number, starting at 1.
        name: Idempotency key that identifies the batch if it is resubmitted.
        offsets: The last id assigned in each table before this load.
        absorbed: Earlier batches whose live rows were compacted into this load's directories.
        removes: A table of ``person_id`` values whose earlier rows and edges this load deletes.
        removed: The tombstone directories for ``persons`` and ``facts``.
        removed_rows: Number of rows deleted from each table.
    """

    batch: int
    name: str
    offsets: dict[str, int]
    staged: dict[str, StagedTable]
    absorbed: list[int] = field(default_factory=list)
    stored: dict[str, StoredTable] = field(default_factory=dict)
    removes: str | None = None
    removed: dict[str, str] = field(default_factory=dict)
    removed_rows: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_record(cls, record: dict) -> "Load":
        staged = {
            name: StagedTable(**table) for name, table in record["staged"].items()
        }
        stored = {
            name: StoredTable(**table) for name, table in record["stored"].items()
        }
        return cls(**record | {"staged": staged, "stored": stored})

    @property
    def last_ids(self) -> dict[str, int]:
        """The maximum accepted id of each staged table, before applying the offset."""
        return {name: table.last_id or 0 for name, table in self.staged.items()}


def _get_table_sources(
    name: str, loads: list[Load]
) -> dict[str, tuple[list[str], StructType]]:
    """Return the directories and schema of a table's data (``stored``) and any tombstones (``removed``)."""
    data_folders = [load.stored[name].folder for load in loads if name in load.stored]
    sources = {
        "stored": (data_folders, StructType([_BATCH_FIELD, *CDM_TABLES[name].schema]))
    }
    kind = "facts" if name == EDGE_TABLE else "persons"
    if tombstone_folders := [
        load.removed[kind] for load in loads if load.removed_rows.get(name)
    ]:
        sources["removed"] = tombstone_folders, TOMBSTONE_SCHEMAS[kind]
    return sources


def _build_live_rows_sql(name: str, loads: list[Load]) -> str:
    """Build SQL for a table's live rows, forcing a sort-merge join above ``BROADCAST_IDS`` tombstones."""
    tombstoned_tables = LINKED_TABLES if name == EDGE_TABLE else ["person"]
    num_tombstones = sum(
        load.removed_rows.get(table, 0) for load in loads for table in tombstoned_tables
    )
    if num_tombstones <= BROADCAST_IDS:
        return _TOMBSTONE_FILTER_SQL[name]
    aliases = "a, b" if name == EDGE_TABLE else "gone"
    return _TOMBSTONE_FILTER_SQL[name].replace(
        "SELECT", f"SELECT /*+ MERGE({aliases}) */"
    )


class CdmTarget:
    """A CDM stored at ``path``, which need not exist yet. Supports only one writer at a time."""

    file_options = PARQUET_WRITE_OPTIONS

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.names = CatalogViews(spark, path, self._selects)
        self._begun = Journal(spark, f"{path}/loads/begun")
        self._committed = Journal(spark, f"{path}/loads/committed")
        self._known: list[Load] = []

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "CdmTarget":
        """Open an existing target, raising ``FileNotFoundError`` if it has no committed loads."""
        target = cls(spark, path)
        if not target.loads():
            raise FileNotFoundError(f"Nothing has been loaded into {path}")
        return target

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first."""
        cached_loads = self._known
        new_batches = self._committed.numbers()[len(cached_loads) :]
        self._known = cached_loads + [
            Load.from_record(self._committed.read(batch)) for batch in new_batches
        ]
        return self._known

    def live_loads(self) -> list[Load]:
        """Return the committed loads that have not been superseded by a compaction."""
        loads = self.loads()
        compacted_batches = {batch for load in loads for batch in load.absorbed}
        return [load for load in loads if load.batch not in compacted_batches]

    def unfinished_load(self) -> Load | None:
        """Return the load that was started but not committed, if any."""
        batch, record = self._begun.latest()
        return Load.from_record(record) if batch > len(self.loads()) else None

    def next_offsets(self) -> dict[str, int]:
        """Return the last id assigned in each table, using the commit records to avoid a table scan."""
        if loads := self.loads():
            latest = loads[-1]
            return {
                name: offset + latest.last_ids.get(name, 0)
                for name, offset in latest.offsets.items()
            }
        for name in CDM_TABLES:
            entries = list_names(self.spark, f"{self.path}/{name}")
            if any(not entry.startswith(("batch-", "_", ".")) for entry in entries):
                raise FileExistsError(
                    f"{self.path} was filled by another tool; see append_to_foreign_cdm"
                )
        return {name: 0 for name, table in CDM_TABLES.items() if table.id_column}

    def tables(self, loads: list[Load] | None = None) -> Tables:
        """Return a snapshot of the eight CDM tables, built from ``loads`` or by default all live loads."""
        loads = self.live_loads() if loads is None else loads

        def read_table(name: str) -> DataFrame:
            dfs = {
                role: self.read(*source)
                for role, source in _get_table_sources(name, loads).items()
            }
            if "removed" in dfs:
                return self.spark.sql(_build_live_rows_sql(name, loads), **dfs)
            return dfs["stored"]

        return LazyTables.of(CDM_TABLES, read_table)

    def _selects(self) -> dict[str, str]:
        """Return each table's view definition as SQL over its files, excluding the ``batch`` column."""
        loads = self.live_loads()

        def build_relation(folders: list[str], schema: StructType) -> str:
            if not folders:
                return empty_relation_sql(schema)
            return parquet_relation_sql(
                self.spark, build_folder_glob(self.path, folders)
            )

        def build_select(name: str) -> str:
            relations = {
                role: build_relation(*src)
                for role, src in _get_table_sources(name, loads).items()
            }
            from_clause = relations["stored"]
            if "removed" in relations:
                from_clause = (
                    f"({_build_live_rows_sql(name, loads).format(**relations)})"
                )
            return (
                f"SELECT {', '.join(CDM_TABLES[name].schema.names)} FROM {from_clause}"
            )

        return {name: build_select(name) for name in CDM_TABLES}

    def quarantine(self, name: str) -> DataFrame:
        """Return the rejected staging rows of table ``name``, with their batch and rejection reason."""
        stored = [load.stored[name] for load in self.loads() if name in load.stored]
        schema = StructType(
            [
                _BATCH_FIELD,
                *CDM_TABLES[name].staging_schema,
                StructField("reason", TEXT),
            ]
        )
        return self.read(
            [t.quarantine_folder for t in stored if t.quarantine_folder], schema
        )

    def load_records(self) -> DataFrame:
        """Return the commit records as a DataFrame, for querying the load history."""
        schema = """
            batch int, name string, offsets map<string, bigint>, absorbed array<int>,
            staged map<string, struct<
                staged_rows: bigint, rejected_rows: bigint, first_id: bigint, last_id: bigint>>,
            stored map<string, struct<target_rows: bigint>>, removed_rows map<string, bigint>
        """
        paths = [self._committed.path(load.batch) for load in self.loads()]
        return self.spark.read.schema(schema).json(paths)

    def read(self, folders: list[str], schema: StructType) -> DataFrame:
        """Read the given Parquet directories, relative to the target's path."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.range(0).select().to(schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def begin(self, load: Load) -> None:
        """Record a load before any data is written, reserving its batch number."""
        self._begun.write(load.batch, asdict(load))

    def append_table(self, df: DataFrame, table_folder: str, batch: int) -> str:
        """Write a batch of one table and return its directory, reusing a completed earlier attempt."""
        prefix = f"batch-{batch:06d}-"
        for name in list_names(self.spark, f"{self.path}/{table_folder}"):
            folder = f"{table_folder}/{name}"
            if name.startswith(prefix) and exists(
                self.spark, f"{self.path}/{folder}/_SUCCESS"
            ):
                return folder
        folder = f"{table_folder}/{prefix}{uuid.uuid4().hex}"
        df.write.options(**self.file_options).parquet(f"{self.path}/{folder}")
        return folder

    def commit(self, load: Load) -> None:
        """Commit a load, making all of its tables visible atomically."""
        self._committed.write(load.batch, asdict(load))
        self.names.refresh()

    def unused_folders(self) -> list[str]:
        """List the directories of failed attempts and compacted batches, which can be deleted."""
        loads = self.live_loads()
        live_folders = {
            table.folder for load in loads for table in load.stored.values()
        }
        live_folders |= {folder for load in loads for folder in load.removed.values()}
        batch_folders = [
            f"{table}/{name}"
            for table in [
                *CDM_TABLES,
                *(f"removed/{kind}" for kind in TOMBSTONE_SCHEMAS),
            ]
            for name in list_names(self.spark, f"{self.path}/{table}")
            if name.startswith("batch-")
        ]
        return [
            f"{self.path}/{folder}"
            for folder in batch_folders
            if folder not in live_folders
        ]
