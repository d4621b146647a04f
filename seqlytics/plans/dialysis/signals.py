"""Align the three feeds on one time grid, impute missing values, add trends and build per-measurement windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered, pad_left
from seqlytics.functions.numeric import (
    flag,
    or_zero,
    spread,
    coefficient_of_variation,
    integer_divide,
)
from seqlytics.functions.parsing import strip_file_marks
from seqlytics.operators.joins import aggregate_since_previous, asof_join
from seqlytics.operators.profile import null_counts
from seqlytics.operators.timeseries import (
    chronological_split,
    fill_from_session_then_entity,
    build_horizon_windows,
    interpolate,
    lagged_delta,
)
from seqlytics.plans.dialysis.ingest import (
    KEY_CHANNELS,
    SESSION_KEYS,
    TIME_COLUMN,
    read_feed_files,
    readings,
)
from seqlytics.sources.files import read_parquet
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import MACHINE_CHANNELS, read_table
from seqlytics.sources.workspace import materialize

# These channels hold program numbers, where null means that no program is set.
PROFILE_CHANNELS = ("ufprofile", "sodiumpfile")

WEARABLE_MEASURES = ("hr_mean", "hr_cv", "spo2_mean", "spo2_cv")
TREND_COLUMNS = (
    "systole",
    "previous_systole",
    "ufrate",
    "effectivebf",
    "hr_mean",
    "spo2_mean",
)

# Model features from the readings before a measurement. The measurement itself is excluded to avoid label leakage.
SIGNALS = (
    "previous_systole",
    "delta_previous_systole",
    "ufrate",
    "effectivebf",
    "hr_mean",
    "spo2_mean",
)
HISTORY_LENGTH = 6
HYPOTENSION_DROP_THRESHOLD = 20

HORIZON_SIGNALS = ("previous_systole", "ufrate", "effectivebf", "hr_mean", "spo2_mean")
HOLDOUT_PERCENT = 30

MACHINE_SCHEMA = (
    "feed string, patient_id bigint, session_date date, second_of_day int, "
    + ", ".join(f"{name} double" for name in MACHINE_CHANNELS)
)
INTEGRATED_SCHEMA = """
    patient_id bigint, session_date date, second_of_day int, ufrate double, effectivebf double, measure_second int,
    systole bigint, diastolic bigint, pulserate bigint, previous_systole bigint,
    hr_mean double, hr_cv double, spo2_mean double, spo2_cv double"""


def resample_machine_readings(readings_df: DataFrame, bucket_seconds: int) -> DataFrame:
    """Interpolate nulls per patient, then average each channel in time buckets measured from the session start."""
    channels_df = readings_df.filter(F.col("feed") == "machine").select(
        *SESSION_KEYS, TIME_COLUMN, *MACHINE_CHANNELS
    )
    machine_df = materialize(channels_df.fillna(0, PROFILE_CHANNELS))
    interpolated_df = interpolate(
        machine_df, ["patient_id"], ["session_date", TIME_COLUMN], MACHINE_CHANNELS
    )
    bucket = integer_divide(
        F.col(TIME_COLUMN) - F.min(TIME_COLUMN).over(Window.partitionBy(*SESSION_KEYS)),
        bucket_seconds,
    )
    return (
        interpolated_df.withColumn("bucket_no", bucket.cast("int"))
        .groupBy(*SESSION_KEYS, "bucket_no")
        .agg(
            F.count("*").alias("readings"),
            F.min(TIME_COLUMN).alias("first_second"),
            *(F.avg(name).alias(name) for name in MACHINE_CHANNELS),
        )
    )


def _prepare_pressure_measurements(readings_df: DataFrame) -> DataFrame:
    """Pair each pressure measurement with the previous systolic value, for use in an as-of join.

    Each row is effective from the time its measurement becomes the next one due. A session's first measurement is
    effective from midnight through its own timestamp, inclusive. A trailing row with a null measurement covers
    the readings after the session's last measurement.
    """
    session_window = Window.partitionBy(*SESSION_KEYS).orderBy(TIME_COLUMN)
    measurement = F.struct(
        F.col(TIME_COLUMN).alias("measure_second"), "systole", "diastolic", "pulserate"
    )
    pressure_df = readings_df.filter(
        (F.col("feed") == "pressure") & F.isnotnull("systole")
    ).withColumns(
        {
            "is_first": F.row_number().over(session_window) == 1,
            "next": F.lead(measurement).over(session_window),
        }
    )
    initial_interval = F.struct(
        F.lit(0).alias(TIME_COLUMN),
        measurement.alias("match"),
        F.lit(None).cast("bigint").alias("previous_systole"),
    )
    next_interval = F.struct(
        (F.col(TIME_COLUMN) + flag(F.col("is_first"))).alias(TIME_COLUMN),
        F.col("next").alias("match"),
        F.col("systole").alias("previous_systole"),
    )
    is_empty_interval = F.col("next.measure_second").eqNullSafe(
        next_interval[TIME_COLUMN]
    )
    intervals = F.array_compact(
        F.array(
            F.when(F.col("is_first"), initial_interval),
            F.when(~is_empty_interval, next_interval),
        )
    )
    return pressure_df.select(*SESSION_KEYS, F.inline(intervals)).select(
        *SESSION_KEYS, TIME_COLUMN, "match.*", "previous_systole"
    )


def join_feeds(
    readings_df: DataFrame, channels: Sequence[str] = KEY_CHANNELS
) -> DataFrame:
    """Join each machine reading to the next pressure measurement and wearable aggregates since the previous reading."""
    machine_df = readings_df.filter(F.col("feed") == "machine").select(
        *SESSION_KEYS, TIME_COLUMN, *channels
    )
    wearable_df = readings_df.filter(F.col("feed") == "wearable").select(
        *SESSION_KEYS, TIME_COLUMN, "hr", "spo2"
    )
    aggregations = dict(
        zip(
            WEARABLE_MEASURES,
            (
                F.avg("hr"),
                coefficient_of_variation("hr"),
                F.avg("spo2"),
                coefficient_of_variation("spo2"),
            ),
        )
    )
    with_wearable_df = aggregate_since_previous(
        machine_df,
        wearable_df,
        SESSION_KEYS,
        TIME_COLUMN,
        aggregations,
        bounded_groups=True,
    )
    integrated_df = asof_join(
        with_wearable_df,
        _prepare_pressure_measurements(readings_df),
        SESSION_KEYS,
        TIME_COLUMN,
        bounded_groups=True,
    )
    return integrated_df.select(
        *integrated_df.drop(*WEARABLE_MEASURES).columns, *WEARABLE_MEASURES
    )


def read_integrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dialysis records in ``data_dir`` and join their feeds."""
    return join_feeds(
        materialize(readings(read_table(spark, data_dir, "dialysis_records")))
    )


def fill_and_add_trends(integrated_df: DataFrame) -> DataFrame:
    """Keep readings between two pressure measurements, impute missing wearable values and add lagged deltas."""
    bounded_df = integrated_df.dropna(subset=["systole", "previous_systole"]).select(
        *SESSION_KEYS,
        TIME_COLUMN,
        "measure_second",
        "systole",
        "previous_systole",
        "ufrate",
        "effectivebf",
        *WEARABLE_MEASURES,
    )
    imputed_df = fill_from_session_then_entity(
        bounded_df, *SESSION_KEYS, TIME_COLUMN, WEARABLE_MEASURES
    )
    session_window = Window.partitionBy(*SESSION_KEYS).orderBy(TIME_COLUMN)
    return imputed_df.withColumns(
        {f"delta_{name}": lagged_delta(name, session_window) for name in TREND_COLUMNS}
    )


def build_measurement_windows(trends_df: DataFrame) -> DataFrame:
    """Build one example per measurement, with a left-padded history of preceding signals and a hypotension label."""
    signals = F.array(*(or_zero(name).cast("double") for name in SIGNALS))
    history = pad_left(
        collect_ordered(signals, TIME_COLUMN),
        HISTORY_LENGTH,
        F.lit([0.0] * len(SIGNALS)),
    )
    return trends_df.groupBy(*SESSION_KEYS, "measure_second").agg(
        F.count("*").alias("readings"),
        history.alias("history"),
        flag(
            F.max(F.col("previous_systole") - F.col("systole"))
            >= HYPOTENSION_DROP_THRESHOLD
        ).alias("hypotension"),
    )


def build_forecast_windows(
    trends_df: DataFrame, past_rows: int, target_rows: int
) -> DataFrame:
    """Build per-session windows of ``past_rows`` standardised inputs followed by ``target_rows`` hypotension labels.

    Each patient's sessions are split chronologically, and z-score statistics come from the training windows only.
    """
    signals = F.array(*(or_zero(name).cast("double") for name in HORIZON_SIGNALS))
    label = flag(
        F.col("previous_systole") - F.col("systole") >= HYPOTENSION_DROP_THRESHOLD
    )
    horizon_df = build_horizon_windows(
        trends_df,
        Window.partitionBy(*SESSION_KEYS).orderBy(TIME_COLUMN),
        signals,
        label,
        past_rows,
        target_rows,
    )
    windows = materialize(
        horizon_df.select(
            *SESSION_KEYS, F.col(TIME_COLUMN).alias("target_second"), "past", "targets"
        )
    )

    patient_window = Window.partitionBy("patient_id")
    session_rank = F.row_number().over(patient_window.orderBy("session_date"))
    session_count = F.count("*").over(patient_window)
    sessions = windows.select(*SESSION_KEYS).distinct()
    splits = materialize(
        sessions.withColumn(
            "split", chronological_split(session_rank, session_count, HOLDOUT_PERCENT)
        )
    )
    windows = windows.join(splits, SESSION_KEYS)

    signal_cols = [F.get("row", i) for i in range(len(HORIZON_SIGNALS))]
    train_timesteps = windows.filter("split = 'train'").select(
        F.explode("past").alias("row")
    )
    signal_stats = train_timesteps.agg(
        *(F.struct(or_zero(F.avg(col)), spread(col)) for col in signal_cols)
    ).first()

    def standardise_timestep(timestep: Column) -> Column:
        return F.array(
            *(
                (timestep[i] - mean) / (stddev or 1)
                for i, (mean, stddev) in enumerate(signal_stats)
            )
        )

    past = F.transform("past", standardise_timestep).alias("past")
    return windows.select(*SESSION_KEYS, "target_second", "split", past, "targets")


def dialysis_horizon_windows(
    spark: SparkSession, feed_dir: str, past_rows: int = 5, target_rows: int = 3
) -> DataFrame:
    """Build multi-step forecasting windows from feed files stored in one directory per feed."""
    readings_df = materialize(
        readings(read_feed_files(spark, feed_dir, folder_per_feed=True))
    )
    return build_forecast_windows(
        fill_and_add_trends(join_feeds(readings_df)), past_rows, target_rows
    )


def dialysis_machine_downsample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_seconds: int = 1800,
) -> DataFrame:
    """Downsample each session's machine channels to bucket means, write them, and return them in long format.

    Uses the readings that ``dialysis_ingest`` wrote to ``out_dir`` if present, and otherwise reads ``data_dir``.
    """
    out = Outputs(spark, out_dir)
    if out.has("readings"):
        readings_df = read_parquet(spark, out.path("readings"), MACHINE_SCHEMA)
    else:
        records = read_table(spark, data_dir, "dialysis_records")
        readings_df = readings(
            records.filter(strip_file_marks("feed") == "machine"), MACHINE_CHANNELS
        )
    resampled_df = out.export(
        f"machine_means_{bucket_seconds}s",
        resample_machine_readings(readings_df, bucket_seconds),
    )
    bucket_keys = [*SESSION_KEYS, "bucket_no"]
    metadata_cols = ["readings", "first_second"]
    unpivoted_df = resampled_df.unpivot(
        [*bucket_keys, *metadata_cols], MACHINE_CHANNELS, "channel", "mean_value"
    )
    return unpivoted_df.select(*bucket_keys, "channel", *metadata_cols, "mean_value")


def dialysis_integration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pressure and wearable data aligned to the machine's time grid, and report the remaining null counts."""
    out = Outputs(spark, out_dir)
    integrated_df = out.publish("integrated", read_integrated(spark, data_dir))
    out.csv("integrated_nulls", null_counts(integrated_df))
    return integrated_df


def dialysis_fill_and_deltas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the integrated table, building it if missing, and export it with imputed values and lagged deltas."""
    out = Outputs(spark, out_dir)
    integrated_df = out.resume(
        "integrated", INTEGRATED_SCHEMA, lambda: read_integrated(spark, data_dir)
    )
    return out.export("with_deltas", fill_and_add_trends(integrated_df))


def dialysis_measurement_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled examples used to train the hypotension models."""
    return build_measurement_windows(
        fill_and_add_trends(read_integrated(spark, data_dir))
    )
