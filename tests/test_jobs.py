"""Test job results against SQL, physical plans and entry points, using the sample tables."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from siftwell.__main__ import main
from siftwell.jobs import load_expected_sql
from siftwell.jobs.registry import JOBS
from siftwell.jobs.tables import SCHEMAS
from tests.support import assert_matches_sql, get_physical_plan, write_tables

# These results cannot be expressed in SQL. They are checked in test_open_results.py and test_conditions.py.
JOBS_WITHOUT_EXACT_RESULTS = {
    "aggregate_count_distinct_approx",
    "aggregate_quantiles_approx",
    "aggregate_random_sample",
    "field_weight_fit",
    "frequent_terms_approx",
    "nested_query_search",
    "raw_query_search",
    "stemmed_article_search",
    "summarize_matches",
    "text_stemmed_search",
}

# Jobs whose plan depends on input size. Other jobs are tested on large inputs in test_job_examples.py.
SIZE_DEPENDENT_JOBS = """
    aggregate_change_stream aggregate_computed_rows batch_filter_search batch_ranked_search document_push_merge
    entity_aggregate entity_search entity_search_ids entity_search_one filter_combined force_reindex index_search_load
    index_search_rows joined_index_reference_refresh load_reference_lists load_references post_change_stream
    reference_tree_facets reindex_resume score_explanation score_ranking search_alert_stream store_change_stream
    stored_tag_search stream_index_search written_index_search
""".split()

# Change log jobs, each paired with the number of log files present on the first run.
STREAMING_JOB_CASES = [
    *(("change_routing", num_files) for num_files in (1, 2, 3)),
    *(
        (name, 1)
        for name in (
            "address_change_merge",
            "profile_change_stream",
            "search_alert_stream",
        )
    ),
    *(
        (name, 2)
        for name in (
            "aggregate_change_stream",
            "joined_index_change_stream",
            "store_change_stream",
        )
    ),
    *(
        (name, 3)
        for name in (
            "post_change_stream",
            "stream_index_search",
            "term_postings_stream",
        )
    ),
    *(
        ("live_rebuild_stream", 1),
        ("multi_table_index_stream", 3),
        ("score_statistics_stream", 3),
    ),
    ("field_index_change_stream", 3),
]


@pytest.mark.parametrize(
    "name",
    [
        "field_index_search",
        "live_rebuild_stream",
        "multi_table_index_stream",
        "pattern_index_search",
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, side_by_side, name):
    data_dir = write_tables(tmp_path, {})
    side_by_side(
        lambda name: assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, load_expected_sql(name), True
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "reindex_resume",
        "force_reindex",
        "document_push_merge",
        "address_change_merge",
        "change_routing",
    ],
)
def test_job_rerun_is_idempotent(spark, small_data_dir, tmp_path, side_by_side, name):
    def assert_idempotent(name):
        JOBS[name](spark, small_data_dir, f"{tmp_path}/{name}")
        assert_matches_sql(
            JOBS[name](spark, small_data_dir, f"{tmp_path}/{name}"),
            small_data_dir,
            load_expected_sql(name),
        )

    side_by_side(assert_idempotent)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "entity_search",
            ["GreaterThanOrEqual(age,25)", "LessThan(created_at,2025-01-01T00:00:01)"],
            "bio",
        ),
        (
            "filter_raw_condition",
            ["Or(IsNull(age),LessThanOrEqual(age,45))", "EqualTo(soft_delete,0)"],
            "name",
        ),
        (
            "filter_combined",
            ["In(tier, [free,plus,pro])", "GreaterThanOrEqual(lat,45.45"],
            "circle_refs",
        ),
        ("aggregate_time_buckets", ["GreaterThan(view_count,0)"], "body"),
        ("index_search_rows", ["StringStartsWith(doc_key,1900e:)"], "index_name"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, small_data_dir, name, pushed, unread
):
    lines = get_physical_plan(JOBS[name](spark, small_data_dir)).splitlines()
    assert all(
        any(predicate in line for line in lines if line.startswith("PushedFilters"))
        for predicate in pushed
    )
    assert not any(unread in line for line in lines if line.startswith("ReadSchema"))


@pytest.mark.parametrize(
    "name",
    ["text_phrase", "text_proximity", "filter_reference_lists", "highlight_matches"],
)
def test_searches_use_single_scan_without_shuffle(spark, small_data_dir, name):
    plan = get_physical_plan(JOBS[name](spark, small_data_dir))
    assert plan.count("ReadSchema") == 1 and "Exchange" not in plan


def test_pagination_avoids_global_sort(spark, small_data_dir):
    plan = get_physical_plan(JOBS["score_ranking"](spark, small_data_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
        and "hashpartitioning" not in plan
    )


def test_readme_examples_run(spark, small_data_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "data_dir": small_data_dir, "out_dir": str(tmp_path)}
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)
    assert not namespace["live"].documents().isEmpty()


def test_command_line(spark, small_data_dir, tmp_path, capsys):
    main([])
    assert capsys.readouterr().out.count("\n") == len(JOBS)
    main(
        [
            "joined_index_build",
            small_data_dir,
            "--out-dir",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert (tmp_path / "out" / "index").is_dir()
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        small_data_dir,
        load_expected_sql("joined_index_build"),
    )
    with pytest.raises(SystemExit):
        main(["entity_search", small_data_dir, "--out-dir", str(tmp_path)])
