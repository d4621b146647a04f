"""Feature engineering for mail sends and their recipients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import polynomial_terms
from seqlytics.functions.numeric import finite, flag
from seqlytics.functions.parsing import parse_date, parse_digits
from seqlytics.functions.rules import first_match, one_hot
from seqlytics.functions.times import iso_weekday
from seqlytics.ml.pca import fit_principal_axes
from seqlytics.operators.distributions import find_iqr_outliers
from seqlytics.operators.scaling import impute, fit_z_scores
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import (
    ALL_MAIL_COUNT_COLUMNS,
    MAIL_ACTIVITIES,
    MAIL_COUNT_COLUMNS,
    SCHEMAS,
    read_table,
)

LABEL = "open_flag"
COUNT_COLUMNS = ["subject_line_length", *ALL_MAIL_COUNT_COLUMNS]

# Mail domains tiered by open rate. Unlisted domains are in the low tier.
MIDDLE_TIER_DOMAINS = ("@cedar.example", "@elm.example")
HIGH_TIER_DOMAINS = ("@fir.example", "other")

# Ages up to CHILD_AGE are treated as invalid. Ages in [SENIOR_AGE, PLACEHOLDER_AGE) are capped at SENIOR_AGE.
CHILD_AGE = 15
SENIOR_AGE = 65
PLACEHOLDER_AGE = 118


def read_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mail sends table from ``data_dir``."""
    return read_table(spark, data_dir, "mail_sends")


def build_trend_columns(activity: str) -> dict[str, Column]:
    """Return the change in an activity's ten-day rate from the 60- to 30-day and the 30- to 10-day lookback window."""
    last_10, last_30, last_60 = map(F.col, MAIL_COUNT_COLUMNS[activity])
    return {
        f"{activity}_trend_long": last_30 / 3 - last_60 / 6,
        f"{activity}_trend_short": last_10 - last_30 / 3,
    }


def indicators() -> list[Column]:
    """One-hot encode country, age group, two profile attributes and domain tier, dropping each baseline level."""
    age = F.nanvl("age", F.lit(None))
    return [
        *one_hot("country_code", range(1, 7)),
        flag(age < 30),
        flag(age >= 30),
        *one_hot("attr_1", (0, 1)),
        *one_hot("attr_3", range(1, 5)),
        flag(F.col("mail_domain").isin(*MIDDLE_TIER_DOMAINS)),
        flag(F.col("mail_domain").isin(*HIGH_TIER_DOMAINS)),
    ]


def build_send_columns(sends: DataFrame) -> dict[str, Column]:
    """Build feature expressions for the send date and for each activity's recency and trends.

    'Never' is imputed with the maximum observed recency, computed separately for labelled and unlabelled sends.
    """
    days = {
        activity: parse_digits(f"last_{activity}_day", 9).cast("int")
        for activity in MAIL_ACTIVITIES
    }
    is_labelled = F.isnotnull(LABEL)
    max_days = sends.agg(
        *(
            F.array(
                F.max(F.when(is_labelled, value)), F.max(F.when(~is_labelled, value))
            )
            for value in days.values()
        )
    ).first()

    send_date = parse_date(F.substring("grass_date", 1, 10))
    features = {
        "send_day": F.dayofmonth(send_date),
        "send_weekday": iso_weekday(send_date),
    }
    for activity, (labelled_max, unlabelled_max) in zip(MAIL_ACTIVITIES, max_days):
        is_never = F.col(f"last_{activity}_day") == f"Never {activity}"
        recency = first_match(
            [(is_never & is_labelled, labelled_max), (is_never, unlabelled_max)],
            days[activity],
        )
        features |= {
            f"never_{activity}": flag(is_never),
            f"{activity}_days": recency,
            **build_trend_columns(activity),
        }
    return features


def build_open_features(sends: DataFrame) -> DataFrame:
    """Return one row per send with its features and label."""
    features = [value.alias(name) for name, value in build_send_columns(sends).items()]
    return sends.select(
        "row_id",
        LABEL,
        "subject_line_length",
        *features,
        F.array(*indicators()).alias("indicators"),
    )


def impute_ages(sends: DataFrame) -> DataFrame:
    """Return the recipient's clamped age and its mean, median and mode imputations for each send."""
    age = F.col("age")
    is_complete = (
        F.isnotnull("age")
        & F.isnotnull("attr_1")
        & F.isnotnull("attr_2")
        & F.isnotnull("attr_3")
        & F.isnotnull("mail_domain")
    )
    clamped_age = first_match(
        [
            (age.isNull() | (age <= CHILD_AGE), 0),
            ((age >= SENIOR_AGE) & (age < PLACEHOLDER_AGE), SENIOR_AGE),
        ],
        age,
    )
    return impute(sends.withColumn("age", finite("age")), "age").select(
        "row_id",
        age.isNull().alias("was_missing"),
        is_complete.alias("complete"),
        clamped_age.alias("age_clamped"),
        "age_by_mean",
        "age_by_median",
        "age_by_mode",
    )


def build_polynomial_features(sends: DataFrame, degree: int = 2) -> DataFrame:
    """Return the polynomial terms of the open counts, both raw and as z-scores fitted on the labelled sends."""
    terms = polynomial_terms(MAIL_COUNT_COLUMNS["open"], degree)
    scaled = fit_z_scores(sends.filter(F.isnotnull(LABEL)), terms)
    return sends.select(
        "row_id",
        F.array(*terms).alias("terms"),
        F.when(scaled[0].isNotNull(), F.array(*scaled)).alias("scaled"),
    )


def compute_count_components(sends: DataFrame) -> DataFrame:
    """Return the first principal component of each activity's three counts per send, fitted on the labelled sends."""

    def build_component_struct(
        activity: str,
        component: Column | None,
        loadings: list[float] | None,
        explained_ratio: float | None,
    ) -> Column:
        values = F.struct(*map(F.lit, (activity, component, loadings, explained_ratio)))
        return values.cast(
            "struct<activity: string, component: double, loadings: array<double>, explained_ratio: double>"
        )

    component_structs = [
        (
            build_component_struct(
                activity,
                axes.coordinate(MAIL_COUNT_COLUMNS[activity], 0),
                axes.loadings[:, 0].tolist(),
                float(axes.explained_ratios[0]),
            )
            if axes.explained_ratios.size
            else build_component_struct(activity, None, None, None)
        )
        for activity, axes in fit_principal_axes(
            sends.filter(F.isnotnull(LABEL)), MAIL_COUNT_COLUMNS
        ).items()
    ]
    return sends.select("row_id", F.inline(F.array(*component_structs)))


def mail_open_features(
    spark: SparkSession,
    labelled_csv: str,
    unlabelled_csv: str,
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write the features of the labelled and unlabelled sends as two tables with the same schema."""
    store = Outputs(spark, out_dir)
    sends = store.load_csv(
        "sends",
        [labelled_csv, unlabelled_csv],
        SCHEMAS["mail_sends"],
        multiline=multiline,
    )
    features = build_open_features(sends)
    labelled, unlabelled = run_concurrently(
        spark,
        lambda: store.table("labelled_features", features.filter(F.isnotnull(LABEL))),
        lambda: store.table("unlabelled_features", features.filter(F.isnull(LABEL))),
    )
    return labelled.union(unlabelled)


def mail_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each count column using the interquartile range (IQR) rule."""
    return find_iqr_outliers(read_sends(spark, data_dir), ["row_id"], COUNT_COLUMNS)


def mail_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare common imputation strategies for recipient age."""
    return impute_ages(read_sends(spark, data_dir))


def mail_polynomial_features(
    spark: SparkSession, data_dir: str, degree: int = 2
) -> DataFrame:
    """Expand the open counts into polynomial features so that a linear model can use their interactions."""
    return build_polynomial_features(read_sends(spark, data_dir), degree)


def mail_count_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each activity's three highly correlated counts to one principal component."""
    return compute_count_components(read_sends(spark, data_dir))
