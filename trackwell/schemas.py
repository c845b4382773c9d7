"""Column layouts of the raw exports, staged tables and marts."""

from __future__ import annotations

# Raw daily-activity export columns, as the CSV header names them.
ACTIVITY_RAW = ["Id", "ActivityDate", "TotalSteps", "TotalDistance", "VeryActiveMinutes",
                "FairlyActiveMinutes", "LightlyActiveMinutes", "SedentaryMinutes", "Calories"]
# Raw sleep export columns.
SLEEP_RAW = ["Id", "SleepDay", "TotalSleepRecords", "TotalMinutesAsleep", "TotalTimeInBed"]

# Staged activity columns, in order.
ACTIVITY_STAGED = ["user_id", "activity_date", "total_steps", "total_distance",
                   "very_active_minutes", "fairly_active_minutes", "lightly_active_minutes",
                   "sedentary_minutes", "calories"]
# Staged sleep columns, in order.
SLEEP_STAGED = ["user_id", "sleep_date", "total_sleep_records", "total_minutes_asleep",
                "total_time_in_bed"]

ACTIVITY_MEASURES = ACTIVITY_STAGED[2:]
SLEEP_MEASURES = SLEEP_STAGED[2:]

# Raw table name, its export table, and the header column that dates its rows.
DATASETS = {
    "daily_activity": {"folder": "activity", "date_column": "ActivityDate", "columns": ACTIVITY_RAW},
    "sleep": {"folder": "sleep", "date_column": "SleepDay", "columns": SLEEP_RAW},
}

SOURCE_FILE = "source_file"
