"""End-to-end tests that check job results and side outputs against hand-computed values. All data is synthetic."""

import json
from datetime import date, datetime

import numpy as np
import pytest

from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.ads import costs, forecast
from seqlytics.plans.audience import buyers, daily, interests, labels, reading, reports
from seqlytics.plans.audience.traffic import TRAFFIC_SCHEMA
from seqlytics.plans.bank import cards, features, journey
from seqlytics.plans.dialysis import signals
from seqlytics.plans.mail.features import (
    COUNT_COLUMNS,
    mail_age_imputation,
    mail_outliers,
)
from seqlytics.plans.purchase_power import purchases
from seqlytics.plans.purchase_power.features import (
    build_shift_labels,
    pivot_shift_membership,
)
from seqlytics.plans.shop import activity, clusters, log, states
from seqlytics.sources.outputs import Outputs
from tests.support import assert_rows, write_tables, read_csv_output, rows, table


def make_event(user: int, day: int, event_type: str, category: int = 1) -> dict:
    noon = f"2019-10-{day:02} 12:00:00 UTC"
    return {
        "user_id": user,
        "event_time": noon,
        "event_type": event_type,
        "category_id": category,
    }


def test_state_sequence_covers_days_up_to_first_purchase(spark, tmp_path):
    events = [
        make_event(1, 17, "view"),
        make_event(1, 19, "favorite"),
        make_event(1, 20, "view", 9),
        make_event(1, 20, "view", 9),
    ]
    events += [
        make_event(1, 20, "purchase"),
        make_event(1, 25, "purchase", 2),
        make_event(1, 26, "purchase", 3),
    ]
    events += [
        make_event(2, 5, "view"),
        make_event(2, 5, "purchase"),
        make_event(2, 6, "purchase", 2),
    ]
    result_df = states.shopper_state_sequences(
        spark, write_tables(spark, tmp_path, shop_events=events), tmp_path, 3
    )
    expected = ["browse", "no_browse", "directly_add_to_consider", "browse_to_purchase"]
    assert rows(result_df) == [(1, date(2019, 10, 20), expected, [1, 0, 1, 2])]
    assert read_csv_output(tmp_path / "daily_states.csv").to_numpy().tolist() == [
        [1, "2019-10-20", *expected]
    ]
    assert rows(spark.read.json(f"{tmp_path}/daily_counts.json"), "days.views") == [
        ([1, 0, 0, 2],)
    ]


def test_activity_counts_all_events_and_distinct_users(spark):
    events = [make_event(1, 5, "view")] * 2 + [
        make_event(1, 5, "cart") | {"user_session": "s"},
        make_event(2, 6, "view"),
    ]
    activity_df = activity.aggregate_activity_by_time(
        log.parse_event_times(table(spark, "shop_events", events, product_id=7))
    )
    by_day = [("05", "*", 3, 1, 2), ("05", "cart", 1, 1, 1), ("05", "view", 2, 1, 1)]
    by_day += [("06", "*", 1, 1, 1), ("06", "view", 1, 1, 1)]
    expected = [
        ("hour", "12", "*", 4, 2, 2, 1),
        ("hour", "12", "cart", 1, 1, 1, 1),
        ("hour", "12", "view", 3, 2, 1, 1),
    ]
    expected += [("day", f"2019-10-{day}", *counts, 1) for day, *counts in by_day]
    expected += [
        ("day_hour", f"2019-10-{day} 12", *counts, 1) for day, *counts in by_day
    ]
    assert_rows(activity_df, expected)


def test_recovers_and_profiles_synthetic_shopper_clusters(spark, tmp_path):
    event_types, events = (None, "view", "cart"), []
    for user in range(42):
        events += [
            make_event(user, day, event_types[user % 3])
            for day in range(6, 20)
            if user % 3 and day != 6 + user // 3
        ]
        events += [
            make_event(user, 6 + user // 3, event_type)
            for event_type in ("view", "cart")
        ] + [make_event(user, 20, "view")]
        events += [
            make_event(user, 20 + category * (user % 3 == 2), "purchase", category)
            for category in range(3)
        ]
    data_dir = write_tables(spark, tmp_path, shop_events=events)
    clusters_pdf = clusters.shopper_sequence_clusters(
        spark, data_dir, tmp_path, max_clusters=3
    ).toPandas()
    assert (
        set(clusters_pdf["k"]) == {3}
        and len(set(zip(clusters_pdf["user_id"] % 3, clusters_pdf["medoid"]))) == 3
    )
    assert sorted(read_csv_output(tmp_path / "cluster_sizes.csv")["repeat_share"]) == [
        0,
        0,
        1,
    ]
    assert read_csv_output(tmp_path / "silhouettes.csv")[
        "silhouette"
    ].max() == pytest.approx(clusters_pdf["silhouette"][0])

    profiles_df = clusters.shopper_cluster_profiles(
        spark, f"{tmp_path}/missing", tmp_path
    )
    entropy = float(np.log(14) - 13 / 14 * np.log(13))
    modal_states = [
        (state, 13, 13 / 14, entropy, 13.0)
        for state in ("no_browse", "browse", "directly_add_to_consider")
    ]
    assert_rows(
        profiles_df.where("day_no = 0 AND is_modal").drop(
            "medoid", "day_no", "is_modal"
        ),
        modal_states,
    )
    assert read_csv_output(tmp_path / "frequent_sequences.csv")[
        "share"
    ].tolist() == pytest.approx([1 / 14] * 30)


def test_finds_favourite_merchant_per_weekday(spark):
    monday_noon = 1_570_420_800

    def make_purchase(
        day_offset: int,
        category: str | None,
        merchant: str,
        amount: int,
        actor: str = "a",
    ) -> dict:
        merchant_attrs = {
            "consumption_category_desc": category,
            "merchant_name": merchant,
            "merchant_flag": "Y",
        }
        attrs = {
            "action": {"twd_amt": amount},
            "channel": {"loc_type_town": "T"},
            "object": merchant_attrs,
        }
        return {
            "actor_id": actor,
            "action_time": monday_noon + day_offset * 86_400,
            "attrs": json.dumps(attrs),
        }

    records = [
        make_purchase(0, "food", "Deli", 10),
        make_purchase(7, "fuel", "Pump", 9),
        make_purchase(0, "food", "Deli", 1, "rare"),
    ]
    records += [make_purchase(1, "food", "Cafe", 1)] * 2 + [
        make_purchase(1, None, "Kiosk", 1)
    ] * 3
    purchases_df = table(spark, "bank_journey", records, event_name="card_purchase")
    result_df = cards.find_favourite_merchants(
        purchases_df, "2019-09-30", last_week=8, min_purchases=5
    )
    assert rows(result_df) == [("a", 1, "food", "T", "Cafe"), ("a", 2, None, "T", None)]


def test_builds_one_feature_row_per_actor(spark):
    self_transfer = {
        "target_customer_id": "a",
        "target_acct_nbr": "2",
        "target_bank_code": "013",
    }
    records = [
        {"action_time": 0, "twd_amt": 500.0, "risk_label": 1, **self_transfer},
        {"action_time": 86_400, "action_sponsor": "others"},
        {"action_time": 3 * 86_400, "twd_amt": 1000.0},
        {"action_time": 5, "twd_amt": 9.0, "risk_label": 3},
    ]
    defaults = {
        "actor_id": "a",
        "acct_nbr": "1",
        "customer_class_code": "I",
        "risk_label": 0,
        "action_sponsor": "self",
    }
    amount_stats = (500.0, (2 / 3) ** 0.5, 750.0, 2**0.5 / 3)
    gap_stats = (1.0, 1.0, 1.0, 2**0.5, 1.0, 0.0)
    expected = ("a", 1, *amount_stats, *gap_stats, 2, 2, 1, 1, 2, 1, 1, 1, 0.5, 0.5)
    assert_rows(
        features.build_actor_features(
            table(spark, journey.EXTRACT_SCHEMA, records, **defaults)
        ),
        [expected],
    )


def test_compares_client_audience_with_traffic_baseline(spark):
    visits = (
        [("keen", 1)] * 2
        + [("keen", 2), ("casual", 1), ("casual", 3), ("idle", 1)]
        + [("stranger", 3)] * 2
    )
    traffic_df = table(
        spark,
        TRAFFIC_SCHEMA,
        [{"user_id": user, "shop_id": shop} for user, shop in visits],
    )
    result_df = reports.rank_baseline_differences(traffic_df, 1, "shop_id", top=20)
    expected = [(2, 25, 25, 75, -25, -25), (3, 75, -25, -75, 25, -75)]
    assert (
        rows(
            result_df,
            "shop_id",
            "baseline_pct",
            "diff_all",
            "diff_group_2",
            "diff_group_3",
            "diff_vip",
        )
        == expected
    )


def test_cleans_and_imputes_exported_purchases(spark, tmp_path):
    records = [
        {
            "shop_id": 1,
            "purchase_value": 300.0,
            "num_items": 900.0,
            "content_ids": "a,b,c",
        },
        {"shop_id": 1, "num_items": 2.0, "hit_type": "track", "page_url": "/Thanks"},
        {"shop_id": 2, "num_items": 1.0},
        {"shop_id": 3, "purchase_value": 20.0, "num_items": 1.0, "user_id": "v"},
        {"shop_id": 1, "purchase_value": 999.0, "num_items": 1.0, "currency": "USD"},
        {
            "shop_id": 1,
            "purchase_value": 999.0,
            "num_items": 1.0,
            "hit_type": "track",
            "page_url": "/home",
        },
    ]
    defaults = {
        "user_id": "u",
        "industry_id": 4,
        "currency": "TWD",
        "hit_type": "transaction",
    }
    Outputs(spark, tmp_path).csv(
        "purchases_start_end",
        table(spark, purchases.EXTRACT_SCHEMA, records, **defaults),
    )
    cleaned_df = purchases.purchase_power_clean(spark, f"{tmp_path}/missing", tmp_path)
    expected = [
        (1, 300.0, 3.0, "given"),
        (1, 200.0, 2.0, "shop"),
        (2, 80.0, 1.0, "industry"),
    ]
    assert_rows(
        cleaned_df.select("shop_id", "purchase_value", "num_items", "value_source"),
        expected,
    )
    assert read_csv_output(
        tmp_path / "purchases_start_end_size.csv"
    ).to_numpy().tolist() == [[6, 2]]


def test_imputes_missing_wearable_readings_and_lags_deltas(spark, tmp_path):
    readings = [(1, 10.0, None), (2, 12.0, 60.0), (3, 15.0, 0.0), (4, 11.0, 90.0)]
    records = [
        dict(zip(["second_of_day", "ufrate", "hr_mean"], reading))
        for reading in readings
    ]
    defaults = {
        "patient_id": 1,
        "session_date": date(2020, 8, 1),
        "systole": 100,
        "previous_systole": 120,
    }
    records.append({"second_of_day": 0, "hr_mean": 200.0, "previous_systole": None})
    Outputs(spark, tmp_path).table(
        "integrated", table(spark, signals.INTEGRATED_SCHEMA, records, **defaults)
    )
    filled_df = signals.dialysis_fill_and_deltas(spark, f"{tmp_path}/missing", tmp_path)
    columns = ["second_of_day", "delta_ufrate", "hr_mean"]
    expected = [(1, 0, 60), (2, 0, 60), (3, 2, 70), (4, 3, 90)]
    assert rows(filled_df, *columns) == expected
    assert (
        sorted(
            read_csv_output(tmp_path / "with_deltas.csv")[columns].itertuples(
                index=False
            )
        )
        == expected
    )


def test_industry_totals_deduplicate_buyers_across_shops(spark):
    hits = [
        (1, "u", "transaction", 30.0),
        (1, "u", "transaction", 10.0),
        (1, "v", "track", None),
    ]
    hits += [
        (1, "v", "transaction", None),
        (2, "u", "transaction", 20.0),
        (3, "w", "track", None),
    ]
    records = [
        dict(zip(["shop_id", "user_id", "hit_type", "purchase_value"], hit))
        for hit in hits
    ]
    shop_metrics = [
        (1, 7, 4, 2, 40.0, 20.0, 2.0, 50.0),
        (2, 7, 1, 1, 20.0, 20.0, 1.0, 100.0),
    ]
    shop_metrics += [(3, 7, 1, 0, 0.0, None, None, 0.0)]
    report_df = reports.compare_with_industry(
        table(spark, TRAFFIC_SCHEMA, records, industry_id=7)
    )
    assert_rows(
        report_df, [(*metrics, 6, 3, 60.0, 20.0, 3.0, 50.0) for metrics in shop_metrics]
    )


def test_daily_report_handles_repeated_hour_at_dst_end(spark):
    taipei_times = [(3, 12), (3, 13), (3, 14), (4, 12)]
    records = [
        {"local_time": datetime(2019, 11, day, hour, 30), "user_id": str(day)}
        for day, hour in taipei_times
    ]
    traffic_df = table(
        spark,
        TRAFFIC_SCHEMA,
        records,
        shop_id=1,
        hit_type="transaction",
        purchase_value=2.5,
    )
    assert rows(
        daily.build_daily_report(traffic_df),
        "time_zone",
        "local_date",
        "hits",
        "buyers",
        "revenue",
        "peak_hour",
    ) == [
        ("America/New_York", date(2019, 11, 3), 4, 2, 10.0, 1),
        ("Asia/Taipei", date(2019, 11, 3), 3, 1, 7.5, 12),
        ("Asia/Taipei", date(2019, 11, 4), 1, 1, 2.5, 12),
    ]


def test_one_time_cookies_are_detected_before_date_filtering(spark):
    visits = [("returns", "20191231", "safari"), ("returns", "20200101", "safari")]
    visits += [("once", "20191231", "safari"), ("once", "20200101", "chrome")]
    records = [
        dict(
            zip(["user_id", "shard_date", "user_agent"], visit), page_url=f"/{visit[1]}"
        )
        for visit in visits
    ]
    hits_df = table(spark, "ad_log", records, ad_items=[{"advertiser": "1347"}])
    assert rows(reading.get_reader_urls(hits_df, 1347, "20200101", "20200131")) == [
        ("returns", "/20200101")
    ]


def test_readers_of_same_topic_share_a_cluster(spark):
    vectors = [("a", [2.0, 0.0]), ("b", [0.0, 1.0]), ("c", [0.0, -1.0]), ("d", None)]
    page_views = [
        ("one", "a"),
        ("one", "d"),
        ("two", "a"),
        ("two", "b"),
        ("two", "c"),
        ("three", "b"),
    ]
    page_views += [("cancels", "b"), ("cancels", "c"), ("nothing", "d")]
    urls_df = create_small_dataframe(spark, page_views, "user_id string, url string")
    readers_df = interests.compute_reader_vectors(
        urls_df,
        create_small_dataframe(spark, vectors, "url string, vector array<double>"),
        2,
    )
    clusters_pdf = (
        interests.assign_interest_clusters(readers_df).toPandas().set_index("user_id")
    )
    assert (
        clusters_pdf["articles"].to_dict() == {"one": 1, "two": 3, "three": 1}
        and clusters_pdf["distance"].max() < 1e-5
    )
    assert (
        clusters_pdf["cluster_no"]["one"]
        == clusters_pdf["cluster_no"]["two"]
        == 1 - clusters_pdf["cluster_no"]["three"]
    )


def test_click_window_scaling_is_fitted_on_train_split_only(spark):
    daily_values = enumerate([10, 20, 30, 50, 70, 90], 1)
    records = [
        {"stat_date": date(2020, 1, day), **dict.fromkeys(forecast.MEASURES, n)}
        for day, n in daily_values
    ]
    windows_df = forecast.build_click_windows(
        table(spark, costs.STATISTICS_SCHEMA, records), past_days=1
    )
    actual = [
        (split, history[0][0], target)
        for _, _, split, history, target in rows(windows_df)
    ]
    assert actual == [
        ("train", 0, 20),
        ("train", 0.5, 30),
        ("train", 1, 50),
        ("validation", 2, 70),
        ("test", 3, 90),
    ]


@pytest.fixture(scope="module")
def audience(spark, tmp_path_factory) -> str:
    """Write tables for five users of shop 1253: a repeat buyer ('core'), a repeat visitor ('shy') and three one-time visitors."""
    visits = [
        ("core", 1253, hit_type)
        for hit_type in ("track", "transaction", "transaction", "transaction")
    ]
    visits += [(user, 1253, "track") for user in ("shy", "shy", "a", "b", "c")]
    visits += [
        ("core", 10, "track"),
        ("a", 10, "track"),
        ("a", 11, "track"),
        ("b", 10, "track"),
        ("b", 20, "track"),
    ]
    visits += [("c", 30, "track")]
    page_views = [
        ("a", "n/1"),
        ("a", "n/m/1&utm=x"),
        ("a", "n/2"),
        ("b", "n/1"),
        ("core", "n/3"),
        ("stranger", "n/3"),
    ]
    timestamp = datetime(2020, 1, 1)
    hits = [
        {
            "user_id": user,
            "ad_items": [{"advertiser": str(shop)}],
            "hit_type": hit_type,
            "session_id": str(session_id),
        }
        for session_id, (user, shop, hit_type) in enumerate(visits)
    ]
    hits += [
        {"user_id": user, "ad_items": [{"advertiser": "1347"}], "page_url": url}
        for user, url in page_views
    ]
    purchase_defaults = {
        "user_id": "core",
        "purchase_time": timestamp,
        "ec_id": "1253",
        "currency": "TWD",
        "num_items": "2",
    }
    format_meta_tags = (
        '<meta property="og:title" content="{}"><meta name="{}" content="{}">'.format
    )
    html_by_url = {
        "n/1": format_meta_tags("Tea and TEA: 綠茶禮盒", "keywords", "Gift Box, tea"),
        "n/2": format_meta_tags("Tea and TEA: 綠茶禮盒", "keywords", "tea"),
        "n/3": format_meta_tags("The pot", "description", "2 pots"),
    }
    page_defaults = {
        "page_kind": "article",
        "http_status": 200,
        "fetched_at": timestamp,
    }
    industries = [(10, 1, 1.0), (11, 1, 0.5), (20, 2, 6.0), (30, 3, None)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("audience"),
        ad_log=[
            hit
            | {
                "start_time": timestamp,
                "shard_date": "20200101",
                "user_agent": "pc:x:chrome",
            }
            for hit in hits
        ],
        ad_purchases=[
            purchase_defaults | {"session_id": str(n + 1), "purchase_value": 100 * 3**n}
            for n in range(3)
        ],
        shop_industries=[
            dict(zip(("ec_id", "industry_id", "industry_weight"), row))
            for row in industries
        ],
        crawled_pages=[
            page_defaults | {"fetch_id": n, "url": url, "html": html_by_url[url]}
            for n, url in enumerate(html_by_url)
        ],
        dictionary_words=[{"word": "綠茶", "frequency": 5}],
        user_words=[{"word": "gift box"}],
    )


def test_excludes_orders_at_price_threshold(spark, audience):
    segments = [
        (labels.CORE, 1, 2, 600.0),
        (labels.HESITANT, 1, 0, None),
        (labels.PASSING, 3, 0, None),
    ]
    expected = [(1253, *segment) for segment in segments]
    assert_rows(
        reports.segment_order_values(spark, audience).where("shop_id = 1253"), expected
    )


def test_computes_unweighted_and_weighted_industry_reach(spark, audience):
    passing_rows = [(1, 2, 50.0, 25.0), (2, 1, 25.0, 75.0), (3, 1, 25.0, None)]
    expected = [
        (labels.CORE, 1, 1, 100.0, 100.0),
        *((labels.PASSING, *row) for row in passing_rows),
    ]
    assert_rows(reports.segment_industry_reach(spark, audience), expected)


def test_counts_users_by_visit_and_purchase_frequency(spark, audience):
    expected = [("all", 1, 3, 100.0), ("all", 2, 1, 40.0), ("all", 4, 1, 20.0)]
    expected += [("track", 1, 4, 100.0), ("track", 2, 1, 20.0)]
    expected += [("transaction", 0, 4, 100.0), ("transaction", 3, 1, 20.0)]
    assert_rows(
        labels.audience_frequency_table(spark, audience)
        .where("shop_id = 1253")
        .drop("shop_id"),
        expected,
    )


def test_deduplicates_texts_per_reader_and_counts_all_word_occurrences(
    spark, audience, tmp_path
):
    core_rows = [
        ("title", "pot", 1, 1),
        ("description", "2", 1, 1),
        ("description", "pots", 1, 1),
    ]
    passing_rows = [
        ("title", "tea", 4, 2),
        *(("title", word, 2, 2) for word in ("綠茶", "禮", "盒")),
    ]
    passing_rows += [("keywords", "gift box", 2, 2), ("keywords", "tea", 3, 2)]
    expected = [
        (str(segment), *row)
        for segment, segment_rows in (
            (labels.CORE, core_rows),
            (labels.PASSING, passing_rows),
        )
        for row in segment_rows
    ]
    assert_rows(
        interests.segment_content_words(spark, audience, str(tmp_path)), expected
    )
    tokenized_df = spark.read.parquet(f"{tmp_path}/segmented_fields")
    assert tokenized_df.count() == 9 and rows(
        tokenized_df.where("url = 'n/3'"), "field", "words"
    ) == [
        ("description", ["2", " ", "pots"]),
        ("keywords", []),
        ("title", ["the", " ", "pot"]),
    ]


def test_value_at_iqr_bound_is_not_an_outlier(spark, tmp_path):
    lengths = [3, 4, 10, 11, 12, 13, 14, 20, 21]
    sends = [
        dict.fromkeys(COUNT_COLUMNS, 2)
        | {"row_id": length, "subject_line_length": length}
        for length in lengths
    ]
    sends[4]["open_count_last_10_days"] = 3
    expected = [
        (length, "subject_line_length", length, 4.0, 20.0) for length in (3, 21)
    ]
    outliers_df = mail_outliers(spark, write_tables(spark, tmp_path, mail_sends=sends))
    assert_rows(outliers_df, [*expected, (12, "open_count_last_10_days", 3, 2.0, 2.0)])


def test_imputes_missing_ages_from_unclamped_values(spark, tmp_path):
    profile = {"attr_1": 1.0, "attr_2": 0.0, "attr_3": 2, "mail_domain": "example.org"}
    ages = [15.0, 15.0, 40.0, 70.0, 70.0, 120.0, None, float("inf")]
    sends = [
        profile | {"row_id": row_id, "age": age} for row_id, age in enumerate(ages)
    ]
    sends[2]["attr_3"] = None
    clamped_ages = [0.0, 0.0, 40.0, 65.0, 65.0, 120.0]
    observed_rows = [
        (row_id, False, row_id != 2, clamped_ages[row_id], *[ages[row_id]] * 3)
        for row_id in range(6)
    ]
    imputed_rows = [(row_id, True, False, 0.0, 55.0, 55.0, 15.0) for row_id in (6, 7)]
    assert_rows(
        mail_age_imputation(spark, write_tables(spark, tmp_path, mail_sends=sends)),
        observed_rows + imputed_rows,
    )


def test_histogram_bins_are_half_open_except_last(spark, tmp_path):
    events = [
        make_event(user, 5, "view") | {"product_id": 7}
        for user in (1, 2, 3, 7)
        for _ in range(user)
    ]
    histograms_df = activity.shop_measure_histograms(
        spark, write_tables(spark, tmp_path, shop_events=events), bins=3
    )
    views_df = histograms_df.where(
        "event_type = 'view' AND measure_name LIKE '%events'"
    ).drop("event_type")
    expected = [
        ("user_events", 0, 1.0, 2, 0.5),
        ("user_events", 1, 3.0, 1, 0.25),
        ("user_events", 2, 5.0, 1, 0.25),
    ]
    expected += [
        ("product_events", 0, 13.0, 1, 1.0),
        *(("product_events", bin_index, 13.0, 0, 0.0) for bin_index in (1, 2)),
    ]
    assert_rows(views_df, expected)
    assert histograms_df.count() == 5 * 2 * 3


def test_buyer_at_quartile_boundary_gets_lower_label(spark, tmp_path):
    orders = [
        ("a", 1, 100, "1"),
        ("b", 2, 200, "1"),
        ("c", 2, 900, "3"),
        ("d", 1, 400, "1"),
        ("d", 2, 400, "1"),
    ]
    orders += [("e", 2, value, "1") for value in (200, 400, 600, 800)]
    records = [
        {
            "user_id": user,
            "purchase_time": datetime(2020, month, 28, 12),
            "purchase_value": value,
            "num_items": items,
        }
        for user, month, value, items in orders
    ]
    duplicated_records = [
        row | {"currency": "TWD", "shard_date": shard}
        for row in records
        for shard in ("20200301", "20200302")
    ]
    data_dir = write_tables(spark, tmp_path, ad_purchases=duplicated_records)
    labels_df = buyers.buyer_quartile_labels(spark, data_dir, as_of="2020-03-01")
    assert rows(labels_df) == [
        ("a", 100.0, 100.0, 1, 1, 0, 32),
        ("b", 200.0, 200.0, 1, 1, 0, 1),
        ("c", 300.0, 900.0, 2, 4, 0, 1),
        ("d", 400.0, 400.0, 3, 2, 1, 1),
        ("e", 500.0, 500.0, 4, 3, 2, 1),
    ]


def test_computes_state_frequencies_for_all_three_schemes(spark, tmp_path):
    events = [
        make_event(1, 18, "favorite"),
        make_event(1, 19, "cart"),
        make_event(1, 20, "view"),
    ]
    events += [make_event(1, 20, "purchase", category) for category in (1, 2, 3)]
    result_df = states.shopper_state_frequencies(
        spark, write_tables(spark, tmp_path, shop_events=events), lookback_days=4
    )
    counts_by_scheme = {
        "basic": {"directly_add_to_consider": 2, "browse_to_purchase": 1},
        "intent": {
            "directly_add_to_favorite": 1,
            "directly_add_to_cart": 1,
            "browse_to_purchase": 1,
        },
        "breadth": {
            "directly_add_to_consider": 2,
            "browse_many_categories_to_purchase": 1,
        },
    }
    counts = [
        (scheme, *entry)
        for scheme, state_counts in counts_by_scheme.items()
        for entry in (state_counts | {"no_browse": 2}).items()
    ]
    assert_rows(result_df, [(*row, row[2] / 5) for row in counts])


def test_purchase_is_assigned_to_every_shift_covering_its_date(spark):
    schema = "user_id string, local_time timestamp_ntz, purchase_value double, num_items double"
    purchases_df = create_small_dataframe(
        spark, [("u", datetime(2020, 1, 17, 23), 1500.0, 3.0)], schema
    )
    shift_flags = {"train": [1, 1] + [0] * 8, "predict": [0, 1, 1, 1] + [0] * 6}
    expected = [
        (stage, label, "u", *flags)
        for stage, flags in shift_flags.items()
        for label in ("item_low", "order_high")
    ]
    assert_rows(
        pivot_shift_membership(build_shift_labels(purchases_df, "2020-03")), expected
    )
