"""Test streaming jobs with late data, duplicates across micro-batches, restarts and batch replays."""

import json
import random
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from seqlytics.session import map_concurrently
from seqlytics.streaming import bank, parcels, purchases
from seqlytics.streaming.upserts import UpsertTable
from tests.support import assert_rows, write_inbox_file, rows, table

SECONDS_PER_DAY = 86_400
PURCHASE_DEFAULTS = {
    "user_id": "u",
    "currency": "TWD",
    "purchase_value": 5.0,
    "num_items": "2",
}


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Provide a function that appends one Parquet file to a table's input directory and returns that directory."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def append_file(name, records, **defaults):
        table(spark, name, records, **defaults).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return append_file


def test_late_event_merges_sessions_even_when_batch_is_replayed(
    spark, deliver, tmp_path, monkeypatch
):
    def append_transactions(*times):
        records = [{"action_time": time} for time in times]
        return deliver(
            "bank_journey",
            records,
            actor_id="a",
            event_name="atm_transaction",
            attrs=json.dumps({"action": {"twd_amt": "10"}}),
        )

    input_dir = append_transactions(0, 2 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY + 1)
    assert bank.stream_bank_sessions(spark, input_dir, f"{tmp_path}/out").count() == 3

    def upsert_and_fail(*args, original_upsert=UpsertTable.upsert):
        original_upsert(*args)
        raise OSError("failure made up for the test")

    append_transactions(SECONDS_PER_DAY, 0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_and_fail)
        bank.stream_bank_sessions(spark, input_dir, f"{tmp_path}/out")
    resumed_df = bank.stream_bank_sessions(spark, input_dir, f"{tmp_path}/out")
    assert_rows(
        resumed_df,
        [
            ("a", 0, 2 * SECONDS_PER_DAY, 3, 30.0),
            ("a", 3 * SECONDS_PER_DAY + 1, 3 * SECONDS_PER_DAY + 1, 1, 10.0),
        ],
    )


def test_order_bursts_accumulate_and_deduplicate_across_batches(
    spark, deliver, tmp_path
):
    for minutes in ([30, 40], [30, 5], [59, 40]):
        records = [
            {"order_id": minute, "pay_timestamp": f"2019-10-01 10:{minute:02}:00"}
            for minute in minutes
        ]
        input_dir = deliver("parcel_orders", records, merchant_id=1, buyer_id=2)
    alerts_df = parcels.stream_order_bursts(
        spark, input_dir, f"{tmp_path}/out", files_per_batch=1
    )
    assert rows(alerts_df) == [
        (
            1,
            2,
            datetime(2019, 10, 1, 10),
            4,
            datetime(2019, 10, 1, 10, 5),
            datetime(2019, 10, 1, 10, 59),
        )
    ]


def test_polling_job_processes_new_files_until_stopped(spark, deliver, tmp_path):
    order_defaults = {
        "merchant_id": 1,
        "buyer_id": 2,
        "pay_timestamp": "2019-10-01 10:00:00",
    }
    input_dir = deliver("parcel_orders", [{"order_id": 1}], **order_defaults)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            parcels.stream_order_bursts,
            spark,
            input_dir,
            f"{tmp_path}/out",
            poll_seconds=0.2,
        )
        while not spark.streams.active and not future.done():
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            deliver(
                "parcel_orders", [{"order_id": 2}, {"order_id": 3}], **order_defaults
            )
            query.processAllAvailable()
        finally:
            query.stop()
        assert rows(future.result(), "order_count") == [(3,)]


def test_out_of_order_scan_does_not_overwrite_current_step(spark, deliver, tmp_path):
    for scans in (
        [("SIGNED", 5), ("FAILURE", 5)],
        [("CONSIGN", 1), ("SIGNED", 5), (None, 9), ("GOT", 99)],
    ):
        input_dir = deliver(
            "parcel_steps",
            [
                {"step_action": action, "step_time": f"2019-10-{day:02} 00:00:00"}
                for action, day in scans
            ],
            order_id=1,
        )
        status_df = parcels.stream_parcel_status(spark, input_dir, f"{tmp_path}/out")
    assert rows(status_df) == [
        (
            1,
            "SIGNED",
            datetime(2019, 10, 5),
            3,
            1,
            datetime(2019, 10, 1),
            datetime(2019, 10, 5),
        )
    ]
    assert spark.read.parquet(f"{tmp_path}/out/unreadable_scans").count() == 2


@pytest.mark.parametrize("max_delay", [None, "90 days"])
def test_purchase_match_is_independent_of_arrival_order(
    spark, deliver, tmp_path, max_delay
):
    times = {
        "early": datetime(2020, 1, 1),
        "late": datetime(2020, 3, 1),
        None: datetime(2020, 3, 1),
    }
    for hit_sessions, purchase_sessions in (
        (["late", None], ["early", None]),
        (["early", "late"], ["late", "early"]),
    ):
        hits_dir = deliver(
            "ad_log",
            [
                {"session_id": session_id, "start_time": times[session_id]}
                for session_id in hit_sessions
            ],
            hit_type="track",
        )
        records = [
            {"session_id": session_id, "purchase_time": times[session_id]}
            for session_id in purchase_sessions
        ]
        purchases_dir = deliver("ad_purchases", records, **PURCHASE_DEFAULTS)
        matches_df = purchases.stream_purchase_match(
            spark, hits_dir, purchases_dir, f"{tmp_path}/out", max_delay
        )
    assert rows(matches_df, "session_id", "num_items") == [
        ("early", 2.0),
        ("late", 2.0),
    ]


def test_max_delay_drops_only_rows_older_than_watermark(spark, deliver, tmp_path):
    for order_id, day in enumerate([20, 21, 1, 19]):
        event_time = f"2019-10-{day:02} 10:00:00"
        orders_dir = deliver(
            "parcel_orders",
            [{"order_id": order_id, "pay_timestamp": event_time}],
            merchant_id=1,
            buyer_id=2,
        )
        scans_dir = deliver(
            "parcel_steps",
            [{"step_time": event_time}, {}],
            order_id=1,
            step_action="GOT",
        )
        journey_dir = deliver(
            "bank_journey",
            [{"action_time": day * SECONDS_PER_DAY}],
            actor_id="a",
            event_name="atm_transaction",
        )
    options = {"max_delay": "5 days", "files_per_batch": 1}
    bursts_df = parcels.stream_order_bursts(
        spark, orders_dir, f"{tmp_path}/bursts", min_orders=1, **options
    )
    assert [hour.day for (hour,) in rows(bursts_df, "hour_start")] == [19, 20, 21]
    assert rows(
        parcels.stream_parcel_status(spark, scans_dir, f"{tmp_path}/status", **options),
        "step_count",
    ) == [(3,)]
    assert rows(
        bank.stream_bank_sessions(
            spark, journey_dir, f"{tmp_path}/sessions", **options
        ),
        "transactions",
    ) == [(3,)]


def test_rows_scanned_per_batch_do_not_grow_with_history(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    for week in range(10):
        ids, event_time = range(1000 * week, 1000 * week + 1000), datetime(
            2019, 1, 1
        ) + timedelta(weeks=week)
        records_by_table = {
            "bank_journey": [
                {
                    "actor_id": str(i % 300),
                    "action_time": i * 604,
                    "event_name": "atm_transaction",
                }
                for i in ids
            ],
            "parcel_orders": [
                {
                    "order_id": i,
                    "merchant_id": 1,
                    "buyer_id": i % 250,
                    "pay_timestamp": str(event_time),
                }
                for i in ids
            ],
            "parcel_steps": [
                {
                    "order_id": i % 1500,
                    "step_action": "GOT",
                    "step_time": str(event_time),
                }
                for i in ids
            ],
            "ad_log": [
                {"session_id": str(i), "start_time": event_time, "hit_type": "track"}
                for i in ids
            ],
            "ad_purchases": [
                {"session_id": str(i), "purchase_time": event_time, **PURCHASE_DEFAULTS}
                for i in ids
            ],
        }
        for name, records in records_by_table.items():
            write_inbox_file(tmp_path / name, name, records, week)

    scan_row_counts = defaultdict(list)

    def read_and_count_rows(reader, *paths, original_parquet=DataFrameReader.parquet):
        df = original_parquet(reader, *paths)
        if job_match := re.search(r"/out_(\w+)/", paths[0]):
            scan_row_counts[job_match[1]].append(
                sum(
                    pq.read_metadata(urlparse(path).path).num_rows
                    for path in df.inputFiles()
                )
            )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_rows)
    jobs = {
        "sessions": (bank.stream_bank_sessions, "bank_journey"),
        "bursts": (parcels.stream_order_bursts, "parcel_orders"),
        "status": (parcels.stream_parcel_status, "parcel_steps"),
        "matches": (purchases.stream_purchase_match, "ad_log", "ad_purchases"),
    }

    def run_job(name: str) -> int:
        job, *input_dirs = jobs[name]
        return job(
            spark,
            *(f"{tmp_path}/{subdir}" for subdir in (*input_dirs, f"out_{name}")),
            files_per_batch=1,
        ).count()

    assert map_concurrently(spark, run_job, jobs) == [10_000, 2500, 1500, 10_000]
    # Each job's last scan reads its final result.
    assert [len(scan_row_counts[name]) for name in jobs] == [10, 1, 1, 1]
    assert max(scan_row_counts["sessions"][:-1]) <= 1010


def test_upsert_table_reads_latest_row_per_key_from_committed_batches_only(
    spark, tmp_path
):
    def make_batch(*pairs: tuple):
        return table(
            spark,
            "key int, value int",
            [dict(zip(("key", "value"), pair)) for pair in pairs],
        )

    upsert_table = UpsertTable(
        spark, str(tmp_path), make_batch().schema, ["key"], period="key DIV 10"
    )
    assert rows(upsert_table.read()) == []
    for batch_id, pairs in [
        (0, [(1, 0), (15, 0)]),
        (1, [(15, 1), (27, 1)]),
        (1, [(15, 1), (27, 1)]),
        (2, []),
    ]:
        upsert_table.upsert(make_batch(*pairs), batch_id)
    make_batch((1, 3)).write.parquet(f"{tmp_path}/period=0/batch=3")
    assert rows(upsert_table.read()) == [(1, 0), (15, 1), (27, 1)]
    assert rows(upsert_table.since(1, before_batch=1)) == [(15, 0)]


def test_compaction_preserves_all_snapshots_and_avoids_scanning_superseded_rows(
    spark, tmp_path
):
    schema = "key int, value int, deleted boolean"
    rng = random.Random(0)
    snapshots = [{}]
    upsert_table = UpsertTable(
        spark,
        str(tmp_path),
        table(spark, schema, []).schema,
        ["key"],
        "key DIV 10",
        fan_in=2,
    )
    for batch_id in range(8):
        changes = [
            {"key": key, "value": batch_id, "deleted": rng.random() < 0.3}
            for key in rng.sample(range(20), 9)
        ]
        for _ in range(2 if batch_id == 3 else 1):
            upsert_table.upsert(table(spark, schema, changes), batch_id)
        merged = snapshots[-1] | {
            row["key"]: None if row["deleted"] else batch_id for row in changes
        }
        snapshots.append(
            {key: value for key, value in merged.items() if value is not None}
        )

    for before_batch, snapshot in enumerate(snapshots):
        assert rows(upsert_table.since(0, before_batch)) == sorted(snapshot.items())
    assert rows(upsert_table.since(1, 7)) == sorted(
        pair for pair in snapshots[7].items() if pair[0] >= 10
    )
    scanned_paths = [urlparse(path).path for path in upsert_table.read().inputFiles()]
    assert sum(pq.read_metadata(path).num_rows for path in scanned_paths) == len(
        snapshots[-1]
    )


def test_reads_ignore_skipped_or_incomplete_compaction(spark, tmp_path):
    def make_batch(key: int, value: int):
        return table(spark, "key int, value int", [{"key": key, "value": value}])

    upsert_table = UpsertTable(
        spark, str(tmp_path), make_batch(0, 0).schema, ["key"], fan_in=2
    )
    make_batch(9, -1).write.parquet(f"{tmp_path}/compacted/period=0/batch=1")
    for batch_id, expected in [(0, [(0, 0)]), (2, [(0, 2)]), (3, [(0, 2), (1, 3)])]:
        upsert_table.upsert(make_batch(batch_id % 2, batch_id), batch_id)
        assert rows(upsert_table.read()) == expected
