"""Jobs split inputs too large for the session's settings across more tasks without changing the results."""

from pathlib import Path

import pytest

from shelfwise import sizing
from shelfwise.cli import discover_jobs
from shelfwise.definitions import list_definition_names, load_definition
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    collect_stage_metrics,
)

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCAN_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def outgrown(spark, monkeypatch):
    """Return a session with a single shuffle partition, and disable the small-input threshold."""
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


@pytest.fixture
def assert_small_tasks(outgrown, folders, monkeypatch):
    folder = folders["odd"]
    input_bytes = sum(file.stat().st_size for file in Path(folder).glob("*.parquet"))
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", input_bytes // 8)
    monkeypatch.setitem(sizing.TASK_SIZE_SETTINGS, SHUFFLE_BYTES_KEY, 256)

    def check_job(job_name: str) -> None:
        job = discover_jobs()[job_name]
        results = []
        original_conf = outgrown.conf.getAll

        def run_job() -> None:
            results.append(job(outgrown, folder))
            rows(results[0])

        largest_stage = max(
            collect_stage_metrics(outgrown, run_job),
            key=lambda stage: stage.shuffleReadRecords(),
        )
        tasks = (
            outgrown.sparkContext._jsc.sc()
            .statusStore()
            .taskList(largest_stage.stageId(), largest_stage.attemptId(), 1000)
        )
        records_read = [
            tasks.apply(n).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for n in range(tasks.size())
        ]
        assert max(records_read) < 0.75 * sum(records_read)
        assert outgrown.conf.getAll == original_conf
        if job_name in list_definition_names():
            assert_matches_sql(results[0], folder, load_definition(job_name))
        else:
            monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", input_bytes)
            assert_same_rows(rows(results[0]), rows(job(outgrown, folder)))

    return check_job


def test_sized_session_scales_partitions_and_preserves_smaller_settings(
    outgrown, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", 10)
    outgrown.conf.set(SCAN_BYTES_KEY, "64KB")
    outgrown.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    for input_bytes in (100, 1000):
        (tmp_path / "crawl.txt").write_text("x" * input_bytes)
        for path in (tmp_path, tmp_path / "crawl.txt", tmp_path / "*.txt"):
            session = sizing.get_sized_session(outgrown, str(path))
            assert session.conf.get(INITIAL_PARTITIONS_KEY) == str(input_bytes // 10)
            assert session.conf.get(SHUFFLE_BYTES_KEY) == str(
                sizing.TASK_SIZE_SETTINGS[SHUFFLE_BYTES_KEY]
            )
            assert (
                session.conf.get(SCAN_BYTES_KEY),
                session.conf.get("spark.sql.session.timeZone"),
            ) == ("64KB", "Asia/Tokyo")
            assert sizing.get_sized_session(session, str(path)) is session


def test_result_is_bound_to_caller_session(outgrown, folders):
    sizing.run_in_sized_session(
        outgrown, lambda session: session.range(2), folders["odd"]
    ).createTempView("result")
    assert rows(outgrown.table("result")) == [(0,), (1,)]


def test_recommend_products_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("recommend_products")


def test_reviewer_profiles_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("reviewer_profiles")


def test_score_suspicious_reviewers_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("score_suspicious_reviewers")


def test_top_reviewers_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("top_reviewers")


def test_top_reviewers_by_group_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("top_reviewers_by_group")


def test_run_reports_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("run_reports")


def test_rating_cube_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("rating_cube")


@pytest.mark.parametrize(
    "name",
    ["approx_active_reviewers", "approx_group_quantiles", "approx_heavy_reviewers"],
)
def test_approx_aggregations_run_in_small_tasks(assert_small_tasks, name):
    assert_small_tasks(name)


def test_predict_manipulators_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("predict_manipulators")


def test_predict_ratings_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("predict_ratings")


def test_audit_catalog_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("audit_catalog")


def test_parse_records_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("parse_records")


def test_parse_issues_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("parse_issues")


def test_review_coverage_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("review_coverage")


def test_profile_catalog_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("profile_catalog")


def test_store_catalog_runs_in_small_tasks(assert_small_tasks):
    assert_small_tasks("store_catalog")
