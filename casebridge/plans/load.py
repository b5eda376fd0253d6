"""Stage three: load a staged batch into a CDM target, atomically and exactly once.

A load first writes a write-ahead record of the staged paths, their row counts and the ID offsets. It
then writes its tables in any order and commits. All later steps are determined by that record, so
any subsequent run can resume an interrupted load.
"""

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from casebridge.operators.edges import filter_incident_edges, build_fact_index
from casebridge.operators.loading import is_rejected, prepare_rows_for_load
from casebridge.operators.persons import PERSON_KEY
from casebridge.operators.relational import (
    broadcast_if_small,
    build_pushdown_filter,
    join_lookup,
    prevent_broadcast,
    union_all,
)
from casebridge.plans.summaries import load_history
from casebridge.schemas import CDM_TABLES, EDGE_TABLE, LINKED_TABLES, PERSON_TABLES
from casebridge.sources.filesystem import qualify_path
from casebridge.sources.staging import (
    LoadError,
    profile_batch,
    read_staged,
    write_staging,
)
from casebridge.sources.tables import Tables, require_stage_paths
from casebridge.sources.target import (
    BROADCAST_IDS,
    TOMBSTONE_SCHEMAS,
    CdmTarget,
    Load,
    StagedTable,
    StoredTable,
)
from casebridge.workspace import run_in_parallel, materialize, new_scratch_path

# Maps a table to the tables its foreign keys reference, which must be loaded in the same batch.
_TABLE_DEPENDENCIES = {"person": ("location",), EDGE_TABLE: LINKED_TABLES}


def load_staged_batch(
    spark: SparkSession,
    source: str,
    output: str,
    name: str | None = None,
    merge: bool = False,
) -> DataFrame:
    """Run only stage three, from the staging directory ``source``, and return the load history."""
    target = CdmTarget(spark, output)
    finish_load(target, begin_load(target, source, name, merge))
    return load_history(target)


def finish_interrupted_load(
    spark: SparkSession, source: str, abandon: bool = False
) -> DataFrame:
    """Resume or abandon the interrupted load of the target at ``source`` and return the load history."""
    target = CdmTarget(spark, source)
    if abandon:
        abandon_load(target)
    else:
        resume_load(target)
    return load_history(target)


def compact_target(spark: SparkSession, source: str) -> DataFrame:
    """Compact the target at ``source`` into one directory per table, dropping deleted rows.

    Compaction loads an empty batch that supersedes all others, so it has the same guarantees as any load.
    """
    target = CdmTarget(spark, source)
    staging_path = new_scratch_path(spark, "empty-batch")
    resume_load(target)
    empty_tables = {
        name: target.read([], table.staging_schema)
        for name, table in CDM_TABLES.items()
    }
    write_staging(spark, empty_tables, staging_path)
    staged = profile_batch(spark, require_stage_paths(spark, staging_path))
    batch_id = len(target.loads()) + 1
    load = Load(
        batch_id,
        f"compaction {batch_id}",
        target.next_offsets(),
        staged,
        list(range(1, batch_id)),
    )
    target.begin(load)
    finish_load(target, load)
    return load_history(target)


def append_batch(target: CdmTarget, staging_path: str, name: str | None = None) -> Load:
    """Append the tables in ``staging_path`` to an empty or populated target.

    A batch is identified by its ``name``, or else by a content fingerprint, and reloading it is a
    no-op. Rows without a ``person_id``, and edges that reference them, are quarantined.
    """
    return finish_load(target, begin_load(target, staging_path, name))


def merge_batch(target: CdmTarget, staging_path: str, name: str | None = None) -> Load:
    """Upsert a batch of follow-up reports, replacing all existing rows and edges of its persons.

    Other persons' rows are not rewritten or renumbered. Without a ``name``, a batch is treated as a
    duplicate only if it matches the latest one, since a follow-up may restore an earlier state.
    """
    return finish_load(target, begin_load(target, staging_path, name, merge=True))


def remove_persons(target: CdmTarget, persons: DataFrame) -> Tables:
    """Atomically delete all rows and edges of each ``person_id`` and return the pre-delete snapshot."""
    resume_load(target)
    snapshot = target.tables()
    persons_path = new_scratch_path(target.spark, "persons")
    persons.select(*PERSON_KEY).write.parquet(persons_path)
    batch_id = len(target.loads()) + 1
    load = Load(
        batch_id,
        f"removal {batch_id}",
        target.next_offsets(),
        staged={},
        removes=persons_path,
    )
    target.begin(load)
    finish_load(target, load)
    return snapshot


def resume_load(target: CdmTarget) -> Load | None:
    """Resume the interrupted load, if any, reusing the tables it already wrote."""
    load = target.unfinished_load()
    return finish_load(target, load) if load else None


def abandon_load(target: CdmTarget) -> None:
    """Abandon an interrupted load, e.g. when its staged tables are missing. No IDs are consumed."""
    if load := target.unfinished_load():
        target.commit(
            Load(load.batch, f"{load.name} (abandoned)", load.offsets, staged={})
        )


def begin_load(
    target: CdmTarget, staging_path: str, name: str | None = None, merge: bool = False
) -> Load:
    """Record the start of a new batch's load, or return the committed load if it is already loaded."""
    resume_load(target)
    paths = require_stage_paths(target.spark, qualify_path(target.spark, staging_path))
    _validate_staged_tables(paths, required=CDM_TABLES if merge else ())
    staged = profile_batch(target.spark, paths)
    candidate_loads = committed_loads = target.loads()
    if merge and not name:
        candidate_loads = [load for load in committed_loads if not load.absorbed][-1:]
    name = name or _compute_fingerprint(staged)

    if existing_load := next(
        (load for load in candidate_loads if load.name == name), None
    ):
        if _compute_fingerprint(existing_load.staged) != _compute_fingerprint(staged):
            raise LoadError(f"Batch {name} is already loaded, with different rows")
        return existing_load

    delete_keys_path = staged["person"].path if merge else None
    load = Load(
        len(committed_loads) + 1,
        name,
        target.next_offsets(),
        staged,
        removes=delete_keys_path,
    )
    target.begin(load)
    return load


def write_tables(
    target: CdmTarget, load: Load, names: Iterable[str]
) -> dict[str, StoredTable]:
    """Write the named tables of an in-progress load. They are not visible to readers until the commit."""
    return run_in_parallel(
        target.spark, lambda name: _write_table(target, load, name), names
    )


def finish_load(target: CdmTarget, load: Load) -> Load:
    """Write the remaining tables of an in-progress load and commit them all atomically."""
    if load.batch > len(target.loads()):
        if load.removes:
            load = _write_tombstones(target, load)
        load = replace(load, stored=write_tables(target, load, load.staged))
        target.commit(load)
    return load


def _validate_staged_tables(staged: Iterable[str], required: Iterable[str]) -> None:
    if unknown := set(staged) - set(CDM_TABLES):
        raise LoadError(
            f"The batch has tables that the CDM lacks: {', '.join(sorted(unknown))}"
        )
    expected = {
        dependency
        for name in staged
        for dependency in _TABLE_DEPENDENCIES.get(name, ())
    }.union(required)
    if missing := expected - set(staged):
        raise LoadError(f"The batch lacks {', '.join(sorted(missing))}")


def _compute_fingerprint(staged: Mapping[str, StagedTable]) -> str:
    table_stats = sorted(
        (name, table.staged_rows, table.checksum) for name, table in staged.items()
    )
    return hashlib.sha256(repr(table_stats).encode()).hexdigest()[:16]


def _write_tombstones(target: CdmTarget, load: Load) -> Load:
    """Write tombstones for the persons and facts that a load deletes, and count the deleted rows.

    Data files are clustered by person, so a lookup of a few persons skips nearly all files.
    """
    spark, cdm = target.spark, target.tables()
    persons_df = materialize(
        read_staged(spark, "person", load.removes).select(*PERSON_KEY).distinct()
    )
    pushdown_filter = build_pushdown_filter(persons_df, *PERSON_KEY)
    persons_df = broadcast_if_small(persons_df)
    deleted_rows = {
        name: join_lookup(
            cdm[name].filter(pushdown_filter), persons_df, PERSON_KEY, "left_semi"
        )
        for name in PERSON_TABLES
    }
    matched_persons_df = union_all(
        df.select(*PERSON_KEY) for df in deleted_rows.values()
    ).distinct()
    tombstones = {
        "persons": matched_persons_df.withColumn("batch", lit(load.batch)),
        "facts": build_fact_index(deleted_rows),
    }

    def write_tombstone_table(kind: str) -> str:
        return target.append_table(
            tombstones[kind].to(TOMBSTONE_SCHEMAS[kind]), f"removed/{kind}", load.batch
        )

    tombstone_paths = run_in_parallel(spark, write_tombstone_table, tombstones)
    facts_df = target.read([tombstone_paths["facts"]], TOMBSTONE_SCHEMAS["facts"])
    can_broadcast = facts_df.count() <= BROADCAST_IDS
    deleted_rows[EDGE_TABLE] = filter_incident_edges(
        cdm[EDGE_TABLE],
        broadcast(facts_df) if can_broadcast else prevent_broadcast(facts_df),
    )
    deleted_counts = run_in_parallel(
        spark, lambda name: deleted_rows[name].count(), deleted_rows
    )
    return replace(load, removed=tombstone_paths, removed_rows=deleted_counts)


def _write_table(target: CdmTarget, load: Load, name: str) -> StoredTable:
    staged = load.staged[name]
    batch_col = lit(load.batch)
    staged_df = read_staged(target.spark, name, staged.path)
    reject_condition = is_rejected(name, load.last_ids)

    output_df = prepare_rows_for_load(
        staged_df.filter(~reject_condition), name, load.offsets
    ).withColumn("batch", batch_col)
    if load.absorbed:
        output_df = output_df.unionByName(target.tables()[name])
    output_path = target.append_table(output_df, name, load.batch)

    quarantine_path = None
    if staged.rejected_rows:
        reason = (
            "links a fact without person_id"
            if name == EDGE_TABLE
            else "person_id is missing"
        )
        rejected_df = staged_df.filter(reject_condition).withColumns(
            {"batch": batch_col, "reason": lit(reason)}
        )
        quarantine_path = target.append_table(
            rejected_df, f"quarantine/{name}", load.batch
        )

    appended_count = staged.staged_rows - staged.rejected_rows
    live_loads = target.live_loads()
    existing_count = sum(
        entry.stored[name].rows for entry in live_loads if name in entry.stored
    )
    total_count = (
        existing_count
        + appended_count
        - sum(entry.removed_rows.get(name, 0) for entry in [*live_loads, load])
    )
    return StoredTable(
        output_path,
        quarantine_path,
        total_count if load.absorbed else appended_count,
        total_count,
    )
