"""Test the physical plan properties that scalability depends on."""

import re
from datetime import date
from unittest import mock

import pytest

from placemart.operators.intake import open_lists
from placemart.operators.matching import generate_candidate_pairs
from placemart.operators.targets import filter_recent_reviews
from placemart.queries import intake, monitoring, reports, views
from placemart.session import get_shared_dir
from placemart.sources.warehouse import Warehouse
from placemart.tables import FACT_REVIEWS
from tests.support import day, executed_plan, create_df


def count_hash_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_fact_reviews_parses_each_element_once_and_shuffles_once(spark, dirty):
    reviews_df = views.reviews(spark, dirty.path)
    plan = executed_plan(reviews_df)
    assert (
        count_hash_shuffles(plan) == 1
        and "partial_max" in plan
        and "Python" not in plan
        and "RoundRobin" not in plan
    )
    assert "EqualTo(dataset_kind,reviews)" in plan
    validation_field, array_field, element_field = re.findall(
        r"from_json\(StructField\((\w+)", plan
    )[::-1]
    assert (validation_field, array_field, element_field) == (
        "end",
        "data",
        "review_id",
    )


def test_load_lag_query_prunes_payload_column(spark, dirty):
    assert "raw_payload" not in executed_plan(
        monitoring.approx_load_lag_percentiles(spark, dirty.path)
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.facility_rolling_rating,
        reports.top_facilities_by_type,
        reports.rating_rollup_by_type_and_month,
        monitoring.orphan_facility_ids,
    ],
)
def test_rating_reports_do_not_shuffle_review_text(spark, dirty, query):
    dedup_aggregates = re.findall(
        r"partial_max\(struct\(extracted_at.*", executed_plan(query(spark, dirty.path))
    )
    assert dedup_aggregates and not any(
        "review_text" in aggregate for aggregate in dedup_aggregates
    )


def test_request_planning_parses_intake_lists_once(spark, dirty):
    with mock.patch(
        "placemart.operators.intake.open_lists", side_effect=open_lists
    ) as open_lists_spy:
        requests_df = intake.plan_snapshot_requests(spark, dirty.path)
    assert open_lists_spy.call_count == 1 and "csv_text" not in executed_plan(
        requests_df
    )


def test_duplicate_text_variants_yield_one_candidate_pair(spark):
    schema = "{} bigint, equal_field string, equal_text string, near_text string"
    probes_df, entries_df = (
        create_df(spark, schema.format(side), [(1, "name", "chain", "a" * 200)])
        for side in ("probe", "entry")
    )
    assert generate_candidate_pairs(
        probes_df, entries_df, crowded_block=0
    ).collect() == [(1, 1)]


def test_opening_warehouse_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Warehouse(session, str(tmp_path)).create(FACT_REVIEWS)
    assert session.conf.getAll == original_conf


def test_top_n_limit_is_applied_before_shuffle(spark, dirty):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        executed_plan(reports.top_facilities_by_type(spark, dirty.path)),
    )


def test_intake_range_selection_uses_equi_join(spark, dirty):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition",
        executed_plan(intake.select_intake_rows(spark, dirty.path)),
    )


def test_recent_reviews_prune_old_partitions(spark, warehouse):
    rows = [
        {"review_date": review_date, "extracted_at": day(0)}
        for review_date in (date(2020, 1, 1), date(2026, 4, 1), None)
    ]
    warehouse.replace(
        FACT_REVIEWS,
        create_df(spark, f"{FACT_REVIEWS.schema}, {FACT_REVIEWS.bookkeeping}", rows),
    )
    recent_df = filter_recent_reviews(
        warehouse.read(FACT_REVIEWS), date(2026, 4, 2), days_back=1
    )
    assert re.search(
        r"PartitionFilters: \[\(\(review_date#\d+ >= 2026-04-01\) OR isnull",
        executed_plan(recent_df),
    )
    assert recent_df.count() == 2


def test_results_survive_loss_of_executor_shuffle_output_and_cache(spark, dirty):
    history_df = reports.facility_attribute_history(spark, dirty.path)
    expected = history_df.collect()
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert expected and sorted(history_df.collect()) == sorted(expected)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://cluster"])
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_dir(session) == "hdfs:///shared"
