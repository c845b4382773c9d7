"""Operational runs over a tables folder: loads, landing, reloads and tracked chains.

Each job carries out its writes in a fresh warehouse and lake folder under
the session's shared folder, starting from the folder's tables as the state
before the run (raw tables, manifests, lake objects), and returns the
relation its run produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwell.operators import daily, ingest, loads, manifests, runs
from trackwell.plans import build
from trackwell.plans.loads import (LandingErrors, State, run_direct_load, run_lake_reload, upload_manifest,
                                   run_landing)
from trackwell.plans.models import Models
from trackwell.plans.tracking import EVENTS_TABLE, RunTracker, StepFailed
from trackwell.schemas import DATASETS
from trackwell.session import checkpointed, new_run_folder
from trackwell.sources.lake import LakeStore
from trackwell.sources.tables import Tables
from trackwell.sources.warehouse import Warehouse


PENDING_REPORT = "pending_report"


def _state(spark: SparkSession, tables: Tables) -> State:
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"))
    return State(warehouse, {
        "daily_activity": tables.activity(),
        "sleep": tables.sleep(),
        "ingest_manifest": tables.ingest_manifest(),
        "upload_manifest": tables.upload_manifest(),
    })


def _lake(spark: SparkSession, tables: Tables) -> LakeStore:
    return LakeStore(spark, new_run_folder(spark, "lake"), base=tables.lake_objects())


# -- direct loads ---------------------------------------------------------------------

def direct_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw daily_activity table after a direct load with the defaults."""
    tables = Tables(spark, tables_dir)
    state = _state(spark, tables)
    run_direct_load(spark, tables.drop_files(), state)
    return state.get("daily_activity")


def load_replace_last_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file replace: only the last pending activity file's records remain."""
    tables = Tables(spark, tables_dir)
    state = _state(spark, tables)
    run_direct_load(spark, tables.drop_files(), state, last_file_wins=True)
    return state.get("daily_activity")


def direct_append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing raw activity rows plus the records of pending activity files."""
    tables = Tables(spark, tables_dir)
    state = _state(spark, tables)
    run_direct_load(spark, tables.drop_files(), state, mode="append")
    return state.get("daily_activity")


def direct_ingest_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files still pending after a completed direct load (none when the load is idempotent)."""
    tables = Tables(spark, tables_dir)
    state = _state(spark, tables)
    run_direct_load(spark, tables.drop_files(), state)
    return ingest.pending_loads(tables.drop_files(), state.get("ingest_manifest"))


# -- lake ---------------------------------------------------------------------------------

def _land(spark, drop_files, lake, state) -> DataFrame:
    try:
        return run_landing(spark, drop_files, lake, state)
    except LandingErrors as failed:
        return failed.plan.select("file_name", "lake_key", "action", "error")


def lake_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan a landing run carried out (valid files are landed despite errors)."""
    tables = Tables(spark, tables_dir)
    return _land(spark, tables.drop_files(), _lake(spark, tables), _state(spark, tables))


def landing_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan of a second landing over the lake and manifest the first one left."""
    tables = Tables(spark, tables_dir)
    lake, state = _lake(spark, tables), _state(spark, tables)
    _land(spark, tables.drop_files(), lake, state)
    return _land(spark, tables.drop_files(), lake, state)


def _reloaded(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """A raw table after a full reload; without rows if the lake has no object for it."""
    tables = Tables(spark, tables_dir)
    state = _state(spark, tables)
    run_lake_reload(spark, _lake(spark, tables), state)
    if state.warehouse.exists(dataset):
        return state.warehouse.read(dataset)
    return state.initial[dataset].select(*DATASETS[dataset]["columns"]).limit(0)


def lake_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw daily_activity table after a full reload from the lake."""
    return _reloaded(spark, tables_dir, "daily_activity")


def lake_reload_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sleep table after a full reload from the lake."""
    return _reloaded(spark, tables_dir, "sleep")


def pending_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-days of the health metrics that an append of the pending exports would add or change."""
    tables = Tables(spark, tables_dir)
    current = Models(tables.activity(), tables.sleep())
    raw = {"daily_activity": current.activity_raw, "sleep": current.sleep_raw}
    pending = {}
    for name, table in raw.items():
        rows = loads.direct_load_table(tables.drop_files(), tables.ingest_manifest(), name, None, mode="append")
        empty = table.where(F.lit(False))
        pending[name] = empty if rows is None else empty.unionByName(rows, allowMissingColumns=True)
    added = Models(pending["daily_activity"], pending["sleep"])
    return daily.restated_days(current.stg_daily_activity, current.stg_sleep, added.stg_daily_activity, added.stg_sleep)


# -- tracked chains -------------------------------------------------------------------------

def tracked_direct_run(spark: SparkSession, drop_files: DataFrame, state: State) -> str:
    """Track a run: direct load, then model build; close it as success or failure."""
    tracker = RunTracker(spark, state.warehouse)
    tracker.start()
    try:
        with tracker.step("ingest"):
            run_direct_load(spark, drop_files, state)
        build.build_models(spark, state.get("daily_activity"), state.get("sleep"),
                           Warehouse(spark, state.warehouse.root + "/marts"), tracker)
    except StepFailed as failed:
        tracker.finish(str(failed))
        return tracker.run_id
    tracker.finish()
    return tracker.run_id


def direct_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-history row of a tracked direct run."""
    tables = Tables(spark, tables_dir)
    state = _state(spark, tables)
    run_id = tracked_direct_run(spark, tables.drop_files(), state)
    events = state.warehouse.read(EVENTS_TABLE)
    return runs.run_history(events).where(F.col("run_id") == run_id)


def _with_retry(task, attempts: int = 2):
    for attempt in range(attempts):
        try:
            return task()
        except LandingErrors:
            raise
        except Exception:
            if attempt == attempts - 1:
                raise
    return None


def scheduled_lake_chain(spark: SparkSession, drop_files: DataFrame, lake: LakeStore,
                         state: State) -> tuple[DataFrame, DataFrame]:
    """Detect, land, reload, build and check; return (pending report, check results).

    Each task is retried once. Files that cannot be landed are reported by
    detection and by landing, and the valid files continue down the chain.
    """
    landed = upload_manifest(spark, state)

    def detect() -> DataFrame:
        keys = checkpointed(ingest.lake_keys(drop_files))
        plan = ingest.upload_plan(drop_files, landed, lake.objects(), keys)
        return checkpointed(manifests.pending_report(keys, plan, None))
    report = _with_retry(detect)
    state.warehouse.write(report, PENDING_REPORT)
    try:
        _with_retry(lambda: run_landing(spark, drop_files, lake, state))
    except LandingErrors:
        pass
    _with_retry(lambda: run_lake_reload(spark, lake, state))
    marts = Warehouse(spark, state.warehouse.root + "/marts")
    _with_retry(lambda: build.build_models(spark, state.get("daily_activity"),
                                           state.get("sleep"), marts))
    results = _with_retry(lambda: checkpointed(build.quality_suite(build.published_models(marts))))
    return report, results


def scheduled_lake_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    _, results = scheduled_lake_chain(spark, tables.drop_files(), _lake(spark, tables),
                                      _state(spark, tables))
    return results

