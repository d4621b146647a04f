"""Test the shop event log jobs against hand-computed results."""

from datetime import datetime

from seqlytics.plans.shop import behaviour, log
from tests.support import assert_rows, read_csv_output, table


def events(spark, *records):
    columns = (
        "user_id",
        "event_time",
        "event_type",
        "product_id",
        "category_id",
        "price",
    )
    event_records = (
        dict(zip(columns, (user_id, f"2019-10-{day:02} 10:00:00 UTC", *rest)))
        for user_id, day, *rest in records
    )
    return log.parse_event_times(table(spark, "shop_events", event_records))


def test_cleans_raw_log_and_quarantines_unparseable_rows(spark, tmp_path):
    lines = [
        "header",
        '2019-10-06 14:27:45 UTC,view,1,2310000000436208085,x,"a, ""b""",1.5,7,',
        "2019-11-31 08:00:00 UTC,view,1,2,,,1.5,7,s",
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    cleaned_df = log.shop_log_clean(spark, f"{tmp_path}/log.csv", f"{tmp_path}/out")
    assert_rows(
        cleaned_df,
        [
            (
                datetime(2019, 10, 6, 14, 27, 45),
                "view",
                1,
                2310000000436208085,
                'a, "b"',
                1.5,
                7,
                "unknown",
                10,
                6,
                14,
                27,
                7,
                134,
            )
        ],
    )
    assert read_csv_output(tmp_path / "out/rejected_events.csv")[
        "event_time"
    ].tolist() == ["2019-11-31 08:00:00 UTC"]


def test_pre_purchase_behaviour_excludes_events_after_first_purchase(spark):
    buyer_events = [
        (1, 1, "view", 1, 1, 10),
        (1, 2, "view", 1, 1, 12),
        (1, 2, "view", 1, 1, 12),
        (1, 3, "purchase", 2, 2, 5),
        (1, 4, "view", 3, 1, 7),
    ]
    summary_df = behaviour.aggregate_pre_purchase_behaviour(
        events(
            spark,
            *buyer_events,
            (2, 1, "view", 1, 1, 10),
            (2, 2, "remove_from_cart", 1, 1, 10),
        )
    )
    metric_columns = [
        "view_count",
        "view_products",
        "view_value",
        "view_product_value",
        "remove_value",
        "purchases",
        "active_hours",
        "total_hours",
        "hours_to_purchase",
    ]
    assert_rows(
        summary_df.select(metric_columns),
        [
            (3, 1, 34.0, 22.0, 0.0, 1, 3, 72.0, 48.0),
            (1, 1, 10.0, 10.0, 10.0, 0, 2, 24.0, None),
        ],
    )


def test_repurchase_gaps_weight_repeat_buyers_equally(spark):
    days_by_user = {1: (1, 4, 4, 10), 2: (2, 3), 3: (7, 7)}
    purchases_df = events(
        spark,
        *(
            (user_id, day, "purchase", 1, 9, 1)
            for user_id in days_by_user
            for day in days_by_user[user_id]
        ),
    )
    assert_rows(behaviour.compute_repurchase_gaps(purchases_df), [(9, 2, 2.75)])
