"""Side-effecting runs: direct loads, lake landing, lake reloads and tracked chains.

Every run writes data first and its manifest second, each as a new table
version in a ``Warehouse`` (or as objects in a ``LakeStore``), so a run that
stops at any point can simply be run again:

* a direct load stopped before its manifest write finds the same files
  pending and, under ``replace``, rewrites the same tables;
* a landing stopped after writing an object but before recording it finds the
  object's checksum in the lake and only records it (``sync_manifest``).

Tables that are not yet in the warehouse are read from ``initial`` (for
example the raw tables and manifests as they were before the first run).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwell.operators import ingest, loads, manifests
from trackwell.operators.joins import broadcast_if_small
from trackwell.session import checkpointed
from trackwell.sources.lake import LakeStore
from trackwell.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)
INGEST_MANIFEST = "ingest_manifest"
UPLOAD_MANIFEST = "upload_manifest"


class LoadError(RuntimeError):
    """A load could not start (no CSV file, an unusable table name)."""


class LandingErrors(RuntimeError):
    """Some files could not be landed; the valid ones were landed."""

    def __init__(self, errors: list[str], plan: DataFrame):
        super().__init__("files not landed: " + "; ".join(errors))
        self.errors = errors
        self.plan = plan


class State:
    """Current tables: the warehouse's versions, else the initial tables."""

    def __init__(self, warehouse: Warehouse, initial: dict[str, DataFrame] | None = None):
        self.warehouse = warehouse
        self.initial = initial or {}

    def get(self, name: str) -> DataFrame | None:
        if self.warehouse.exists(name):
            return self.warehouse.read(name)
        return self.initial.get(name)


def _now():
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def _frozen(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A decision table computed once and checkpointed to the shared folder, so the
    writes it drives cannot change it when it is read again."""
    return checkpointed(df)


# -- direct load --------------------------------------------------------------------

def run_direct_load(spark: SparkSession, drop_files: DataFrame, state: State,
                    mode: str = "replace", use_manifest: bool = True,
                    last_file_wins: bool = False) -> DataFrame:
    """Load pending dropped files into their raw tables; return the files loaded.

    Each target table is written once, then the ingest manifest is upserted.
    """
    catalog = ingest.file_catalog(drop_files)
    if catalog.limit(1).count() == 0:
        raise LoadError("the drop folder holds no CSV file")
    bad = (ingest.file_routing(catalog).where(F.col("error").isNotNull())
           .select("file_name").collect())
    if bad:
        raise LoadError("no usable table name for: " + ", ".join(sorted(r[0] for r in bad)))
    manifest = state.get(INGEST_MANIFEST)
    pending = _frozen(spark, ingest.pending_loads(drop_files, manifest, use_manifest))
    names_by_table: dict[str, list[str]] = {}
    for row in pending.select("direct_table", "file_name").collect():
        names_by_table.setdefault(row.direct_table, []).append(row.file_name)
    tables = sorted(names_by_table)
    if mode == "fail" and (taken := [table for table in tables if state.get(table) is not None]):
        raise FileExistsError(f"nothing was loaded, these tables already exist: {', '.join(taken)}")
    for table in tables:
        existing = state.get(table)
        if mode == "append" and state.warehouse.exists(table):
            files = drop_files.where(F.col("file_name").isin(names_by_table[table]))
            state.warehouse.append(
                loads.file_records(files, "file_name", loads.preferred_columns(table), table=existing), table)
            continue
        contents = loads.direct_load_table(drop_files, manifest, table, existing, mode,
                                           use_manifest, last_file_wins, names_by_table[table])
        state.warehouse.write(contents, table)
    if tables:
        old = manifest if manifest is not None else spark.createDataFrame(
            [], "source_filename string, checksum string, ingested_at timestamp, "
                "row_count bigint, status string")
        records = manifests.ingest_records(pending, _now())
        state.warehouse.write(manifests.upsert_ingest_manifest(old, records), INGEST_MANIFEST)
    return pending


# -- lake landing -------------------------------------------------------------------

def upload_manifest(spark: SparkSession, state: State) -> DataFrame:
    """The upload manifest; before the first landing, an empty one."""
    manifest = state.get(UPLOAD_MANIFEST)
    if manifest is not None:
        return manifest
    return spark.createDataFrame(
        [], "s3_key string, source_filename string, checksum string, etag string, "
            "uploaded_at timestamp, byte_size bigint")


def run_landing(spark: SparkSession, drop_files: DataFrame, lake: LakeStore, state: State,
                raise_on_error: bool = True) -> DataFrame:
    """Land new or changed lake-bound files, then record them; return the plan carried out.

    Objects are written before the manifest. Files sharing a key land once,
    with the body of the last file name. Errors do not stop valid files; they
    raise ``LandingErrors`` afterwards (unless ``raise_on_error`` is false).
    """
    manifest = upload_manifest(spark, state)
    plan = _frozen(spark, ingest.upload_plan(drop_files, manifest, lake.objects()))
    uploads = (plan.where(F.col("action") == "upload")
               .groupBy("lake_key").agg(F.max("file_name").alias("file_name")))
    bodies = (drop_files.select("file_name", "content").join(broadcast_if_small(uploads), "file_name")
              .select(F.col("lake_key").alias("key"), "content"))
    lake.write(bodies)
    records = manifests.upload_records(plan, drop_files, _now())
    state.warehouse.write(manifests.upsert_upload_manifest(manifest, records), UPLOAD_MANIFEST)
    counts = plan.agg(F.count_if(F.col("action") == "upload").alias("uploaded"),
                      F.count(F.lit(1)).alias("candidates")).first()
    LOG.info("landed %d of %d candidate files", counts.uploaded, counts.candidates)
    errors = [f"{r.file_name}: {r.error}" for r in
              plan.where(F.col("error").isNotNull()).orderBy("file_name").collect()]
    if errors and raise_on_error:
        raise LandingErrors(errors, plan)
    return plan.select("file_name", "lake_key", "action", "error")


# -- full reload from the lake ----------------------------------------------------------

def run_lake_reload(spark: SparkSession, lake: LakeStore, state: State) -> dict[str, int]:
    """Replace each raw table with all records of its lake objects; record fingerprints.

    A dataset with no objects has its table dropped and its manifest row left
    alone. Returns the rows written per table.
    """
    objects = lake.objects()
    written: dict[str, int] = {}
    for dataset in ("daily_activity", "sleep"):
        folder = f"raw/{ingest.LAKE_FOLDERS[dataset]}/"
        present = (objects.where(F.col("key").startswith(folder)
                                 & F.lower(F.col("key")).endswith(".csv"))
                   .select("key").limit(1).count())
        if not present:
            state.warehouse.drop(dataset)
            continue
        state.warehouse.write(loads.lake_dataset_records(objects, dataset), dataset)
        written[dataset] = state.warehouse.read(dataset).count()
    fingerprints = ingest.batch_fingerprint(objects)
    records = fingerprints.select("source_filename", "checksum", _now().alias("ingested_at"),
                                  "row_count", F.lit("success").alias("status"))
    manifest = state.get(INGEST_MANIFEST)
    if manifest is not None:
        records = manifests.upsert_ingest_manifest(manifest, records)
    state.warehouse.write(records, INGEST_MANIFEST)
    return written
