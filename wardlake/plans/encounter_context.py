"""Point-in-time patient metrics as of the start of each encounter, without leaking future data.

Each record produces a positive delta when it becomes active and a negative delta when it ends.
An encounter's metrics are running sums over the patient's timeline, which avoids a range join
between encounters and the patient's records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from wardlake.functions.dates import MICROSECONDS_PER_DAY
from wardlake.operators.skew import find_hot_keys
from wardlake.operators.summaries import union_with_label, union_all
from wardlake.operators.timelines import (
    GREATEST,
    SUM,
    merge_periods,
    with_event_aggregates,
)
from wardlake.plans.records import RecordsLike, Records, open_records
from wardlake.sources.feeds import (
    ALLERGIES,
    CAREPLANS,
    CONDITIONS,
    ENCOUNTERS,
    MEDICATIONS,
    OBSERVATIONS,
    Feed,
)
from wardlake.storage.lakehouse import Lakehouse, Target
from wardlake.storage.scratch import materialize
from wardlake.storage.tables import Table

RECENT_DAYS = 365

# Maps each active-code metric to (feed, code column, start column, stop column).
_ACTIVE_CODE_SOURCES = {
    "active_conditions": (
        CONDITIONS,
        "condition_code",
        "condition_start_date",
        "condition_end_date",
    ),
    "active_medications": (
        MEDICATIONS,
        "medication_code",
        "medication_start_datetime",
        "medication_end_datetime",
    ),
    "active_allergies": (
        ALLERGIES,
        "allergy_code",
        "allergy_start_date",
        "allergy_end_date",
    ),
    "active_careplans": (
        CAREPLANS,
        "careplan_code",
        "careplan_start_date",
        "careplan_end_date",
    ),
}
_COUNT_COLUMNS = (*_ACTIVE_CODE_SOURCES, "recent_encounters", "recent_observations")
_ENCOUNTER_COLUMNS = {
    "encounter_id": "string",
    "patient_id": "string",
    "start_datetime": "timestamp",
}

ENCOUNTER_CONTEXT = Table(
    "gold",
    "encounter_context",
    {
        **_ENCOUNTER_COLUMNS,
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "last_observed": "timestamp",
    },
)


def build_encounter_context(
    spark: SparkSession, source: RecordsLike, target: Target = None
) -> DataFrame:
    """Write distinct active code counts, recent activity and the last observation time per dated encounter.

    A code is active if one of its records started strictly before the encounter and did not stop
    before it; dates are compared with the encounter's UTC date. Recent activity falls strictly
    before the encounter, within a lookback window of `RECENT_DAYS` days.
    """
    records = open_records(spark, source)
    encounters_df = materialize(
        records.clean(ENCOUNTERS, *_ENCOUNTER_COLUMNS).dropna(), "encounters"
    )
    starts_df = encounters_df.select("patient_id", col("start_datetime").alias("start"))
    observations_df = (
        records.unchecked(OBSERVATIONS, "patient_id", "observation_datetime")
        .toDF(*starts_df.columns)
        .dropna()
    )
    observation_counts_df = observations_df.groupBy(*observations_df.columns).agg(
        count("*").alias("records")
    )
    activity_df = union_with_label(
        {"recent_encounters": starts_df, "recent_observations": observation_counts_df},
        "figure",
    )
    expiry = timestamp_micros(unix_micros("start") + RECENT_DAYS * MICROSECONDS_PER_DAY)
    active_periods_df = materialize(_active_periods(records), "active_periods")
    periods_df = union_all(
        [active_periods_df, activity_df.withColumn("stop", expiry)]
    ).fillna(1, ["records"])

    deltas_df = periods_df.selectExpr(
        "patient_id", "figure", "stack(2, start, records, stop, -records) AS (at, step)"
    )
    metric, delta = col("figure"), col("step")
    events_df = deltas_df.dropna().select(
        "patient_id",
        "at",
        *[when(metric == name, delta).alias(name) for name in _COUNT_COLUMNS],
        when((metric == "recent_observations") & (delta > 0), col("at")).alias(
            "last_observed"
        ),
    )
    context_df = with_event_aggregates(
        encounters_df,
        events_df,
        ["patient_id"],
        row_time="start_datetime",
        event_time="at",
        values={**dict.fromkeys(_COUNT_COLUMNS, SUM), "last_observed": GREATEST},
        is_hot=find_hot_keys(
            union_all([active_periods_df, starts_df, observations_df]), ["patient_id"]
        ),
    )
    return Lakehouse.at(spark, target).overwrite(
        ENCOUNTER_CONTEXT, context_df.fillna(0, list(_COUNT_COLUMNS))
    )


def _active_periods(records: Records) -> DataFrame:
    """Return the active periods per patient and code, merging overlaps so that each code counts once."""

    def read_periods(feed: Feed, *columns: str) -> DataFrame:
        df = records.unchecked(feed, "patient_id", *columns).toDF(
            "patient_id", "code", "start", "stop"
        )
        date_columns = [name for name, data_type in df.dtypes if data_type == "date"]
        return df.withColumns({name: _end_of_day(name) for name in date_columns})

    keys = ["patient_id", "figure", "code"]
    periods_df = union_with_label(
        {name: read_periods(*spec) for name, spec in _ACTIVE_CODE_SOURCES.items()},
        "figure",
    )
    valid_df = periods_df.dropna(subset=[*keys, "start"]).filter(
        "stop IS NULL OR stop > start"
    )
    return merge_periods(
        valid_df, keys, "start", "stop", [], find_hot_keys(valid_df, keys)
    ).drop("code")


def _end_of_day(date_column: str) -> Column:
    """Return the last microsecond of a UTC date, so that it precedes only encounters on later dates."""
    return timestamp_micros(
        (unix_date(date_column).cast("bigint") + 1) * MICROSECONDS_PER_DAY - 1
    )
