"""Tests for watermarked hourly and visit aggregations, checked against a plain Python batch implementation."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from operator import itemgetter

import pytest

from seqlytics.session import run_concurrently
from seqlytics.streaming.traffic import stream_closed_hours, stream_closed_visits
from tests.support import assert_rows, write_inbox_file, rows

FIRST_DAY = datetime(2019, 10, 20)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def two_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def make_hit(
    shard: int | str,
    offset: float | timedelta,
    user: str | None = "u",
    advertisers=("1",),
    kind="track",
) -> dict:
    return {
        "shard_date": (
            shard if isinstance(shard, str) else f"{FIRST_DAY + shard * DAY:%Y%m%d}"
        ),
        "start_time": FIRST_DAY
        + (offset if isinstance(offset, timedelta) else offset * DAY),
        "user_id": user,
        "hit_type": kind,
        "ad_items": advertisers
        and [{"advertiser": advertiser} for advertiser in advertisers],
    }


def on_time(row: dict) -> bool:
    return row["shard_date"] in (
        f"{row['start_time'] + days * DAY:%Y%m%d}" for days in (0, 1)
    )


def counts(hits: list[dict]) -> tuple[int, int]:
    return len(hits), sum(row["hit_type"] == "transaction" for row in hits)


def expected_hourly_traffic(hits: list[dict]) -> list[tuple]:
    groups, hours = defaultdict(list), []
    for row in hits:
        for advertiser in {item["advertiser"] for item in row["ad_items"] or ()} - {
            None
        }:
            groups[
                advertiser, row["start_time"].replace(minute=0, second=0, microsecond=0)
            ].append(row)
    for key, group in groups.items():
        on_time_hits = list(filter(on_time, group))
        hours.append(
            (
                *key,
                *counts(on_time_hits),
                len({row["user_id"] for row in on_time_hits} - {None}),
                len(group) - len(on_time_hits),
            )
        )
    return hours


def expected_visits(hits: list[dict]) -> list[tuple]:
    valid_hits = sorted(
        filter(lambda row: on_time(row) and row["user_id"], hits),
        key=itemgetter("user_id", "start_time"),
    )
    visits = [valid_hits[:1]]
    for previous, row in pairwise(valid_hits):
        if (
            row["user_id"] != previous["user_id"]
            or row["start_time"] - previous["start_time"] > DAY
        ):
            visits.append([])
        visits[-1].append(row)
    return [
        (
            visit[0]["user_id"],
            visit[0]["start_time"],
            visit[-1]["start_time"],
            *counts(visit),
        )
        for visit in visits
    ]


def run_hour_and_visit_streams(spark, tmp_path, **options) -> list:
    return run_concurrently(
        spark,
        lambda: stream_closed_hours(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/hours", **options
        ),
        lambda: stream_closed_visits(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/visits", **options
        ),
    )


def test_emits_results_exactly_once_with_bounded_state(spark, tmp_path):
    rng, hits = random.Random(0), []
    for file_index in range(50):
        shard = file_index // 2
        batch_hits = [
            make_hit(
                shard,
                shard + rng.uniform(-1.2, 1.02),
                rng.choice(
                    ["busy", None, *(str(rng.randrange(600)) for _ in range(3))]
                ),
                rng.choice([None, [], ["1"], ["1"], ["2", None, "2", "01"]]),
                rng.choice(["track", "transaction", None]),
            )
            for _ in range(100)
        ]
        write_inbox_file(
            tmp_path / "inbox", "ad_log", batch_hits + batch_hits[:5], file_index
        )
        hits += batch_hits + batch_hits[:5]

    partial_hours, partial_visits = run_hour_and_visit_streams(
        spark, tmp_path, files_per_batch=1
    )
    partial = {
        "hours": rows(partial_hours.filter("hits > 0")),
        "visits": rows(partial_visits),
    }
    file_contents = {
        path: path.read_bytes() for path in tmp_path.glob("*/closed_*/*.parquet")
    }
    final = dict(zip(partial, run_hour_and_visit_streams(spark, tmp_path, finish=True)))
    assert all(path.read_bytes() == content for path, content in file_contents.items())

    for name, expected in (
        ("hours", expected_hourly_traffic(hits)),
        ("visits", expected_visits(hits)),
    ):
        assert_rows(final[name], expected)
        assert set(partial[name]) < set(expected) and len(partial[name]) > 0.75 * len(
            expected
        )
        batches = spark.read.parquet(f"{tmp_path}/{name}/batches").filter(
            f"query = 'closed_{name}'"
        )
        _, rows_read, state_rows = zip(
            *rows(batches, "batch_id", "rows_read", "state_rows")
        )
        assert len(state_rows) > 50 and max(rows_read) <= 105
        assert (
            max(state_rows[30:]) < 1.2 * max(state_rows[8:30]) < 0.3 * len(expected)
            and state_rows[-1] == 1
        )

    published = spark.read.parquet(f"{tmp_path}/hours/closed_hours")
    assert (
        published.count()
        == published.select("advertiser", "hour_start").distinct().count()
    )
    late_count = len(hits) - sum(map(on_time, hits))
    assert spark.read.parquet(f"{tmp_path}/hours/late_hits").count() == late_count > 0
    assert (
        spark.read.parquet(f"{tmp_path}/visits/late_counts")
        .groupBy()
        .sum("late_rows")
        .first()[0]
        == late_count
    )


def test_handles_boundaries_visit_merges_invalid_shards_and_batch_replay(
    spark, tmp_path
):
    boundary_hits = [make_hit(0, -1), make_hit(0, -DAY - TICK), make_hit(0, 1)]
    shards = [
        [
            make_hit(0, 0.5, "exact"),
            make_hit(0, 0.5, "beyond"),
            make_hit(0, 0.9, "bridged"),
            *boundary_hits,
        ],
        [
            make_hit(1, 1.5, "exact"),
            make_hit(1, 1.5 * DAY + TICK, "beyond"),
            make_hit(1, 2 * DAY - TICK, "bridged"),
        ],
        [make_hit(2, 1, "bridged", kind="transaction"), make_hit(40, 40.2)],
        [
            make_hit(shard_date, 1)
            for shard_date in ("20191132", "2019-10-21", "20191021 ", "")
        ],
    ]
    for file_index, shard in enumerate(shards[:3]):
        write_inbox_file(tmp_path / "inbox", "ad_log", shard, file_index)
    run_hour_and_visit_streams(spark, tmp_path, files_per_batch=1)
    # Simulate each query stopping after writing its last batch but before committing it to the checkpoint.
    for commits_dir in tmp_path.glob("*/progress/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
    write_inbox_file(tmp_path / "inbox", "ad_log", shards[3], 3)

    hours, visits = run_hour_and_visit_streams(spark, tmp_path, finish=True)
    assert_rows(hours, expected_hourly_traffic(sum(shards, [])))
    assert rows(visits, "user_id", "hits", "transactions") == [
        ("beyond", 1, 0),
        ("beyond", 1, 0),
        ("bridged", 3, 1),
        ("exact", 2, 0),
        ("u", 1, 0),
        ("u", 1, 0),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/visits/late_counts")
        .groupBy()
        .sum("late_rows")
        .first()[0]
        == 6
    )


def test_raises_when_shard_arrives_after_end_of_input(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert (
        stream_closed_hours(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out", finish=True
        ).count()
        == 0
    )
    write_inbox_file(tmp_path / "inbox", "ad_log", [make_hit(0, 0.5)], 0)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="out of order"):
            stream_closed_hours(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")
