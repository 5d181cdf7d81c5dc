"""Physical plan checks: Spark-native evaluation, bounded top-k and broadcast dimensions."""

from __future__ import annotations

import pytest

from tallyframe.plans import employees, landed, matrices, movies, products, text, trips, videos

import inspect


def _queries():
    """Every function of (spark, root) in the plan modules."""
    found = []
    for module in (movies, trips, videos, products, employees, matrices, text, landed):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "root"] and not name.startswith("_"):
                found.append(fn)
    return found


QUERIES = _queries()


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, data_dir, query):
    try:
        df = query(spark, f"{data_dir}/sf0.01")
    except Exception as error:
        # Strict jobs that check a dimension's size eagerly meet the bad input while building.
        assert "USER_RAISED_EXCEPTION" in str(error)
        pytest.skip("rejects its input by design")
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize(
    "query", [movies.top_fantasy_movies_job, text.top_words, matrices.sparse_matrix_product_ranked_cells],
    ids=lambda q: q.__name__,
)
def test_global_top_k_is_a_bounded_selection(spark, data_dir, query):
    assert "TakeOrderedAndProject" in plan_of(query(spark, f"{data_dir}/sf0.01"))


@pytest.mark.parametrize("query", [employees.top_paid_per_department, movies.top_movies_per_genre], ids=lambda q: q.__name__)
def test_per_group_top_k_limits_before_the_shuffle(spark, data_dir, query):
    df = query(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "query", [products.product_category_lookup_job, movies.ratings_of_fantasy_movies, matrices.sparse_matrix_multiply_job],
    ids=lambda q: q.__name__,
)
def test_small_dimensions_are_broadcast(spark, data_dir, query):
    plan = plan_of(query(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = movies.most_active_raters(spark, f"{data_dir}/sf0.01")
    plan = plan_of(df)
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan


@pytest.mark.parametrize("query", [movies.late_rating_report, movies.ratings_ahead_of_stream], ids=lambda q: q.__name__)
def test_storage_order_passes_do_not_shuffle_the_facts(spark, data_dir, query):
    plan = plan_of(query(spark, f"{data_dir}/sf0.01"))
    assert "MapInPandas" in plan and "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "Exchange SinglePartition" not in plan
