"""Test that each job with a reference SQL statement returns the same rows and writes its expected outputs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from seqlytics import plans
from seqlytics.cli import find_jobs
from seqlytics.plans.statements import load_statement
from tests.support import assert_matches_sql

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(
    path.stem
    for path in Path(plans.__file__).parent.rglob("*.sql")
    if path.stem in JOBS
)

OUTPUTS = {
    "ad_cross_shop_extract": ["visitors_of_1253.csv"],
    "ad_log_shard_load": ["ad_log.parquet/shard_date=20200101"],
    "audience_labels": ["labels_all_start_end.csv", "cuts_all_start_end.csv"],
    "bank_actor_sequences": ["actor_sequences.json", "features"],
    "bank_journey_extract": ["journey_201910_201912_labels_202001.csv"],
    "bank_transaction_features": ["cleaned_*_v1", "features_*_v1", "actors_*_v1.csv"],
    "buyer_quartile_labels": ["grade_sizes.csv"],
    "dialysis_fill_and_deltas": ["integrated", "with_deltas.csv"],
    "dialysis_integration": ["integrated.csv", "integrated_nulls.csv"],
    "dialysis_machine_downsample": ["machine_means_1800s.csv"],
    "parcel_bin_count_sequences": ["scans_in_20_bins.csv/lead_bucket=3"],
    "parcel_gap_sequences": ["gap_sequences"],
    "parcel_step_sequences": ["step_sequences.csv", "incomplete_orders.csv"],
    "purchase_power_clean": ["purchases_start_end_size.csv"],
    "purchase_power_extract": ["purchases", "purchases_start_end.csv"],
    "purchase_power_features": [
        "buyers_2020-03.csv/stage=train",
        "buyers_2020-03.csv/stage=predict",
    ],
    "purchase_power_shift_labels": ["labels_2020-03/stage=train/shift_no=9"],
    "review_token_sequences": ["vocabulary"],
    "segment_order_values": ["traffic_by_group/user_group=0"],
    "shop_behaviour_before_purchase": ["user_behaviour.csv"],
    "shopper_state_sequences": ["daily_counts.json", "daily_states.csv"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, tmp_path_factory):
    """Yield a future for each selected job's check. Jobs run concurrently because tables this small leave most cores idle."""
    output_root = tmp_path_factory.mktemp("outputs")

    def check_job(name: str) -> None:
        options = {"out_dir": str(output_root / name)} if name in OUTPUTS else {}
        assert_matches_sql(
            JOBS[name](spark, awkward, **options), load_statement(name), awkward
        )
        for output in OUTPUTS.get(name, ()):
            assert any(
                output_root.glob(f"{name}/{output}/part-*")
            ), f"{output} was not written"

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
