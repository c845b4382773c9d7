"""The model graph: staging views and marts derived from the two raw tables.

``Models`` wires the operators together lazily; each property is a DataFrame
plan, built once per instance. ``model_build`` in ``trackwell.plans.build``
materializes them in dependency order.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from trackwell.operators import baseline, daily, staging, volume
from trackwell.operators.joins import as_lookup
from trackwell.session import checkpointed

# Built relation name -> the Models attribute that holds it, in build order.
RELATIONS = [
    ("stg_daily_activity", "stg_daily_activity"),
    ("stg_sleep", "stg_sleep"),
    ("user_daily_activity", "user_daily_activity"),
    ("daily_user_summary", "daily_user_summary"),
    ("mart_daily_health_metrics", "daily_health_metrics"),
    ("user_baseline_activity", "user_baseline_activity"),
    ("user_activity_deviation", "user_activity_deviation"),
    ("mart_data_volume_anomaly", "activity_volume_anomaly"),
]
STAGING_RELATIONS = {"stg_daily_activity", "stg_sleep"}
QUARANTINE_RELATIONS = [("activity_bad_rows", "activity_bad_rows"),
                        ("sleep_bad_rows", "sleep_bad_rows")]


class Models:
    """Lazy plans of every staged table and mart over given raw tables."""

    def __init__(self, activity_raw: DataFrame, sleep_raw: DataFrame, baseline_days: int = 14):
        self.activity_raw = activity_raw
        self.sleep_raw = sleep_raw
        self.baseline_days = baseline_days

    @cached_property
    def stg_daily_activity(self) -> DataFrame:
        return staging.stage_activity(self.activity_raw)

    @cached_property
    def stg_sleep(self) -> DataFrame:
        return staging.stage_sleep(self.sleep_raw)

    @cached_property
    def activity_bad_rows(self) -> DataFrame:
        return staging.activity_bad_rows(self.activity_raw)

    @cached_property
    def sleep_bad_rows(self) -> DataFrame:
        return staging.sleep_bad_rows(self.sleep_raw)

    @cached_property
    def user_daily_activity(self) -> DataFrame:
        return daily.user_daily_activity(self.stg_daily_activity)

    @cached_property
    def daily_user_summary(self) -> DataFrame:
        return daily.daily_user_summary(self.stg_daily_activity, self.stg_sleep)

    @cached_property
    def daily_health_metrics(self) -> DataFrame:
        return daily.daily_health_metrics(self.daily_user_summary)

    @cached_property
    def user_baseline_activity(self) -> DataFrame:
        return baseline.user_baselines(self.user_daily_activity, self.baseline_days)

    @cached_property
    def user_activity_deviation(self) -> DataFrame:
        # Written first: Spark can't split a heavy user in a join right above an aggregation.
        baselines = as_lookup(checkpointed(self.user_baseline_activity))
        return baseline.user_activity_deviation(self.user_daily_activity, baselines)

    @cached_property
    def activity_volume_anomaly(self) -> DataFrame:
        return volume.volume_anomalies(self.stg_daily_activity, "activity_date")

    @cached_property
    def sleep_volume_anomaly(self) -> DataFrame:
        return volume.volume_anomalies(self.stg_sleep, "sleep_date")

    def relation(self, name: str) -> DataFrame:
        """A built relation by its published name."""
        for published, attr in RELATIONS + QUARANTINE_RELATIONS:
            if published == name:
                return getattr(self, attr)
        raise KeyError(name)


class PublishedModels(Models):
    """Models whose relations are read from already-written tables.

    ``tables`` maps a published relation name to its DataFrame; missing ones
    are derived as usual.
    """

    def __init__(self, activity_raw, sleep_raw, tables: dict[str, DataFrame], baseline_days=14):
        super().__init__(activity_raw, sleep_raw, baseline_days)
        for published, attr in RELATIONS + QUARANTINE_RELATIONS:
            if published in tables:
                self.__dict__[attr] = tables[published]
