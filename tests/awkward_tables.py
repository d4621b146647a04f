"""Test copies of the tables with injected edge cases, duplicates and skew. All injected values are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from seqlytics.sources.tables import SCHEMAS

NON_FINITE = [float("nan"), float("inf"), float("-inf")]
EDGE_CASE_STRINGS = [None, "", " padded ", 'a,"b"', "two\nlines", "back\\slash", "é中"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "2019-02-29 10:00:00",
    "2019-10-05 24:00:00",
    "2019-10-5 10:00:00",
    "2019-10-05T10:00:00",
    "2019-11-03 01:30:00",
]

# Values to inject into a small sample of rows, by table and column.
EDGE_CASE_VALUES = {
    "ad_log": {
        "user_id": [None],
        "session_id": [None, ""],
        "hit_type": [None, "Track"],
        "user_agent": [None, "bot", "robot:x", "pc"],
        "page_url": [*EDGE_CASE_STRINGS, "x?utm_source=mail&ownads"],
        "ad_items": [
            None,
            [],
            [None],
            [{"advertiser": "01253"}],
            [{"advertiser": "9" * 30}],
            [{"advertiser": "1253\n"}],
        ],
    },
    "ad_purchases": {
        "user_id": [None],
        "session_id": [None],
        "purchase_value": [None, 0.5, *NON_FINITE],
        "num_items": [None, "0", "1e2", "NaN", "2.5", " 2"],
        "content_ids": EDGE_CASE_STRINGS,
    },
    "shop_events": {
        "event_time": [
            "2019-03-10 02:30:00 UTC",
            "2019-10-05 10:00:00",
            "2019-10-05 10:00:60 UTC",
        ],
        "event_type": ["share"],
        "price": [*NON_FINITE, -0.001],
        "brand": EDGE_CASE_STRINGS,
        "user_session": [None, "", "unknown"],
    },
    "bank_journey": {
        "action_sponsor": [None],
        "action_type": EDGE_CASE_STRINGS,
        "object_id": [None],
        "attrs": [
            None,
            "",
            "[1]",
            "{'action': {}}",
            '{"action": {"twd_amt": 1e3}, "channel": 5}',
            '{"action": {"twd_amt": "-5.5"}}',
        ],
    },
    "bank_accounts": {"risk_label": [None], "start_ym": EDGE_CASE_STRINGS},
    "parcel_orders": {
        "pay_timestamp": EDGE_CASE_TIMESTAMPS,
        "item_det_info": [None, "", "1:0:2;;7:999999999:1.5", "5:1:1.;5:1:1\n"],
    },
    "parcel_steps": {
        "step_time": EDGE_CASE_TIMESTAMPS,
        "step_action": [None, "signed", "ORDERED"],
    },
    "dialysis_records": {
        "patient_no": [None, "x"],
        "daitime": [None, "0", "235959", "126000"],
        "pressure": [None],
        "machine": [None],
        "feed": ["scale"],
    },
    "mail_sends": {
        "age": [*NON_FINITE, 118.0, -3.0],
        "attr_1": NON_FINITE,
        "last_open_day": [None, "never open", "1234567890"],
        "grass_date": ["2019-02-30"],
    },
    "post_lines": {
        "raw_line": ["", "\x01" * 23, "cut\noff"],
        "source_file": ["scoring", "other"],
    },
    "crawled_pages": {"html": [None, "", "<![odd"], "http_status": [None]},
    "product_photos": {
        "file_name": EDGE_CASE_STRINGS[1:],
        "content": [b"\x89PNG\r\n\x1a\n"],
    },
    "documents": {"text": [None, "", "?!"]},
    "labels": {"quality": [None]},
    "embeddings": {
        "embedding": [
            None,
            [0.0] * 64,
            [1.0] * 63,
            [1.0] * 64,
            [2.0] * 64,
            [None] + [1.0] * 63,
            [float("nan")] * 64,
        ]
    },
}

# KEYED_TABLES have a unique first column. In SKEWED_COLUMNS, one hot key is assigned to a third of the rows.
KEYED_TABLES = {
    "shop_industries",
    "dialysis_records",
    "mail_sends",
    "post_lines",
    "crawled_pages",
    "product_photos",
    "documents",
    "labels",
    "embeddings",
}
SKEWED_COLUMNS = {
    "shop_events": "user_id",
    "bank_journey": "actor_id",
    "parcel_orders": "merchant_id",
    "ad_purchases": "ec_id",
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = source_table.to_pylist()
        if name == "parcel_orders":
            records = list({record["order_id"]: record for record in records}.values())
        for column, values in EDGE_CASE_VALUES.get(name, {}).items():
            for i, record in enumerate(
                rng.sample(records, max(len(records) // 50, 3 * len(values)))
            ):
                record[column] = values[i % len(values)]
        if name in SKEWED_COLUMNS:
            for record in records[::3]:
                record[SKEWED_COLUMNS[name]] = records[0][SKEWED_COLUMNS[name]]
        if name not in KEYED_TABLES:
            records += rng.sample(records, len(records) // 20)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, source_table.schema),
            target_dir / f"{name}.parquet",
        )
