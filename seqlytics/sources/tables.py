"""Input table schemas and helpers for reading the tables from a data directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seqlytics.sources.files import read_parquet

# Numeric channels logged by a dialysis machine, in source file order.
MACHINE_CHANNELS = (
    "vpressure apressure tmp abf ttemper atemper conductivity ufrate uftarget ufvolume uftime flowrate "
    "currflowrate bloodleakv cloudingv cyclicpht targetsodium bicarbonatea effectivebf accumulatbv "
    "startsodium ufprofile sodiumpfile hpdelrate"
).split()

MAIL_ACTIVITIES = ("open", "login", "checkout")
MAIL_COUNT_COLUMNS = {
    activity: [f"{activity}_count_last_{days}_days" for days in (10, 30, 60)]
    for activity in MAIL_ACTIVITIES
}
ALL_MAIL_COUNT_COLUMNS = [
    name for names in MAIL_COUNT_COLUMNS.values() for name in names
]

SCHEMAS = {
    "ad_log": """
        user_id string, session_id string, start_time timestamp_ntz, hit_type string,
        ad_items array<struct<advertiser: string>>, user_agent string, page_url string, page_key string,
        browser string, os_name string, device string, shard_date string""",
    "ad_purchases": """
        user_id string, session_id string, purchase_time timestamp_ntz, ec_id string, purchase_value double,
        num_items string, currency string, content_ids string, ip string, shard_date string""",
    "shop_industries": "ec_id bigint, industry_id int, industry_weight double",
    "shop_events": """
        event_time string, event_type string, product_id bigint, category_id bigint, category_code string,
        brand string, price double, user_id bigint, user_session string""",
    "bank_journey": """
        actor_id string, event_name string, yyyymm string, action_sponsor string, action_time bigint,
        action_type string, object_id string, attrs string""",
    "bank_accounts": """
        customer_id string, acct_nbr string, customer_class_code string, yyyymm string, start_ym string,
        risk_label int""",
    "parcel_orders": """
        order_id bigint, order_day string, item_det_info string, pay_timestamp string, buyer_id bigint,
        promise_speed int, own_warehouse int, merchant_id bigint, review_score int""",
    "parcel_steps": """
        order_id bigint, order_date string, logistic_order_id bigint, step_action string, facility_id bigint,
        facility_type int, city_id bigint, logistic_company_id bigint, step_time string""",
    "dialysis_records": f"""
        record_id bigint, feed string, source_file string, patient_no string, daidate string, daitime string,
        pressure struct<systole: string, mean_pressure: string, diastolic: string, pulserate: string>,
        machine struct<{", ".join(f"{channel}: double" for channel in MACHINE_CHANNELS)}>,
        wearable struct<spo2: string, hr: string>""",
    "mail_sends": f"""
        row_id bigint, user_id bigint, country_code int, grass_date string, subject_line_length int,
        last_open_day string, last_login_day string, last_checkout_day string,
        {", ".join(f"{name} int" for name in ALL_MAIL_COUNT_COLUMNS)},
        open_flag int, attr_1 double, attr_2 double, attr_3 int, age double, mail_domain string""",
    "post_lines": "line_id bigint, source_file string, raw_line string",
    "crawled_pages": """
        fetch_id bigint, url string, page_kind string, fetched_at timestamp_ntz, http_status int, html string""",
    "dictionary_words": "entry_id bigint, word string, frequency int",
    "user_words": "entry_id bigint, word string",
    "product_photos": "photo_id bigint, file_name string, category int, content binary",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a partitioned directory, with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def register_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register an input table as a temporary view and return the view name."""
    view_name = f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, str(data_dir)).hex}"
    read_table(spark, data_dir, name).createOrReplaceTempView(view_name)
    return view_name
