"""Parse the delimited post log into features and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import count_occurrences
from seqlytics.functions.numeric import flag, or_zero
from seqlytics.functions.parsing import matches
from seqlytics.functions.rules import any_of
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

FIELD_SEPARATOR, LIST_SEPARATOR = "\x01", "\t"

# Log fields in file order. Training lines have an additional trailing timestamp for each engagement type.
POST_FIELDS = (
    "tokens hashtags post_id media links domains post_type language posted_at "
    "author_id author_followers author_following author_verified author_created "
    "reader_id reader_followers reader_following reader_verified reader_created follows"
).split()
TARGETS = ["replied", "reposted", "commented", "liked"]
FIELDS_BY_SOURCE = {"training": POST_FIELDS + TARGETS, "scoring": POST_FIELDS}

COUNT_FIELDS = (
    "author_followers",
    "author_following",
    "reader_followers",
    "reader_following",
)
MEDIA_TYPES = {"photos": "Photo", "gifs": "GIF", "videos": "Video"}
ID_COLUMNS = ["line_id", "source_file", "post_id", "reader_id"]


def read_post_files(
    spark: SparkSession, log_dir: str, line_end: str = "\n"
) -> DataFrame:
    """Read raw log lines from one directory per source. Each line starts with its ID, followed by its fields."""
    parts = F.split("value", FIELD_SEPARATOR, 2)
    return spark.read.text(log_dir, lineSep=line_end, recursiveFileLookup=True).select(
        F.get(parts, 0).try_cast("bigint").alias("line_id"),
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("source_file"),
        F.get(parts, 1).alias("raw_line"),
    )


def is_valid_line() -> Column:
    """Check that a line has the expected number of fields for its source and numeric follower counts."""

    def build_pattern(fields: list[str]) -> str:
        return r"\x01".join(
            r"\d{1,18}" if name in COUNT_FIELDS else r"[^\x01]*+" for name in fields
        )

    return any_of(
        (F.col("source_file") == source) & matches("raw_line", build_pattern(fields))
        for source, fields in FIELDS_BY_SOURCE.items()
    )


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse valid lines into one column per field, with media counts and binary labels (null for scoring lines)."""
    fields_df = lines.filter(is_valid_line()).select(
        "line_id", "source_file", F.split("raw_line", FIELD_SEPARATOR).alias("fields")
    )
    posts = fields_df.select(
        "line_id",
        "source_file",
        *(
            F.get("fields", i).alias(name)
            for i, name in enumerate(FIELDS_BY_SOURCE["training"])
        ),
    )
    return posts.withColumns(
        {name: F.col(name).try_cast("bigint") for name in COUNT_FIELDS}
        | {
            name: count_occurrences(F.split("media", LIST_SEPARATOR), media_type)
            for name, media_type in MEDIA_TYPES.items()
        }
        | {target: (F.col(target) != "").cast("int") for target in TARGETS}
    )


def build_post_features(lines: DataFrame) -> DataFrame:
    """Build media, link, domain and follower features for each valid line, along with its labels."""
    posts = parse_posts(lines)
    # Empty domains are filtered out of the weights before the left join, so those lines default to a weight of 0.
    domain_weights = posts.groupBy("source_file", "domains").agg(
        F.log2(1 + F.count("*")).alias("domain_weight")
    )
    features = {
        "has_hashtags": flag(F.col("hashtags") != ""),
        "has_links": flag(F.col("links") != ""),
        "is_top_level": flag(F.col("post_type") == "TopLevel"),
        "is_repost": flag(F.col("post_type") == "Repost"),
        **{
            name: flag(F.col(name) == "true")
            for name in ("author_verified", "reader_verified", "follows")
        },
        "domain_weight": or_zero("domain_weight"),
        "author_gap": F.col("author_followers") - F.col("author_following"),
        "reader_gap": F.col("reader_followers") - F.col("reader_following"),
        "follower_gap": F.col("author_followers") - F.col("reader_followers"),
        "following_gap": F.col("author_following") - F.col("reader_following"),
    }
    weighted_df = posts.join(
        materialize(domain_weights).filter(F.col("domains") != ""),
        ["source_file", "domains"],
        "left",
    )
    return weighted_df.select(
        *ID_COLUMNS,
        *MEDIA_TYPES,
        *(expr.alias(name) for name, expr in features.items()),
        *TARGETS,
    )


def engagement_features(
    spark: SparkSession, log_dir: str, out_dir: str | None = None, line_end: str = "\n"
) -> DataFrame:
    """Write features for the training and scoring logs as CSV, and quarantine invalid lines.

    ``log_dir`` contains ``training`` and ``scoring`` subdirectories. Lines in any other directory are invalid.
    """
    lines = read_post_files(spark, log_dir, line_end)
    out = Outputs(spark, out_dir)
    features, _ = run_concurrently(
        spark,
        lambda: out.table("features", build_post_features(lines)),
        lambda: out.json(
            "invalid_lines", lines.filter(~is_valid_line().eqNullSafe(True))
        ),
    )
    out.csv("features", features, partition_by=["source_file"])
    return features
