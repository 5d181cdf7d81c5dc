"""Lookups, merges, the four join kinds and employee rankings on small made-up rows."""

from __future__ import annotations

import os

import pytest

from tallyframe.operators.relational import has_at_most
from tallyframe.plans import employees, jobs, products
from tests.helpers import read_output

# Made-up products and categories; K9 has no category and K3 no product.
PRODUCTS = [(1, 100, "K1"), (2, 250, "K1"), (3, 75, "K2"), (4, 40, "K9")]
CATEGORIES = [("K1", "Kitchen tools"), ("K2", "Books, used"), ("K3", "Garden")]


def _tables(spark, extra_category=None):
    cats = CATEGORIES + ([extra_category] if extra_category else [])
    p = spark.createDataFrame(PRODUCTS, "product_id long, price int, code string")
    c = spark.createDataFrame(cats, "code string, description string")
    return p, c


@pytest.mark.parametrize("extra, counts", [(None, (3, 4, 4, 5)), (("K1", "Cookware"), (5, 6, 6, 7))])
def test_join_kinds_row_counts(spark, extra, counts):
    p, c = _tables(spark, extra)
    rows = products.joins(p, c).collect()
    got = tuple(sum(1 for r in rows if r.join_type == k) for k in ("inner", "left", "right", "full"))
    assert got == counts
    # full = left + right - inner
    assert got[3] == got[1] + got[2] - got[0]


def test_unmatched_category_keeps_its_code_in_right_and_full(spark):
    p, c = _tables(spark)
    rows = products.joins(p, c).collect()
    lonely = [r for r in rows if r.product_id is None]
    assert sorted((r.join_type, r.code, r.description) for r in lonely) == [
        ("full", "K3", "Garden"),
        ("right", "K3", "Garden"),
    ]


@pytest.mark.parametrize("extra", [None, ("K1", "Cookware")])
def test_lookup_gives_one_row_per_product(spark, extra):
    p, c = _tables(spark, extra)
    got = sorted((r.product_id, r.price, r.description) for r in products.describe(p, c).collect())
    assert got == [(1, 100, "Kitchen tools"), (2, 250, "Kitchen tools"), (3, 75, "Books, used"), (4, 40, "")]


def test_lookup_strips_codes_and_descriptions(spark):
    p = spark.createDataFrame([(1, None, " K1\t"), (2, 5, None), (3, 6, "k1")], "product_id long, price int, code string")
    c = spark.createDataFrame([("K1 ", "  Tools "), ("K1", None)], "code string, description string")
    got = sorted((r.product_id, r.price, r.description) for r in products.describe(p, c).collect())
    assert got == [(1, None, "Tools"), (2, 5, ""), (3, 6, "")]


def test_merge_pairs_each_description(spark):
    p, c = _tables(spark, ("K1", "Cookware"))
    got = sorted((r.code, r.product_id, r.description) for r in products.merge(p, c).collect())
    assert got == [
        ("K1", 1, "Cookware"), ("K1", 1, "Kitchen tools"), ("K1", 2, "Cookware"), ("K1", 2, "Kitchen tools"),
        ("K2", 3, "Books, used"),
    ]


def test_lookup_and_join_jobs_write_their_layouts(spark, scratch):
    p, c = _tables(spark)
    root = os.path.join(scratch, "tables")
    p.write.parquet(os.path.join(root, "products.parquet"))
    c.write.parquet(os.path.join(root, "categories.parquet"))
    jobs.run_product_category_lookup(spark, root, os.path.join(scratch, "lookup"))
    assert sorted(read_output(os.path.join(scratch, "lookup"))) == [
        "1\t100 Kitchen tools", "2\t250 Kitchen tools", "3\t75 Books, used", "4\t40 ",
    ]
    prefix = os.path.join(scratch, "joined")
    jobs.run_product_category_joins(spark, root, prefix)
    assert sorted(read_output(prefix + "_rightOuterJoin")) == [
        "(K1,1,100,Kitchen tools)", "(K1,2,250,Kitchen tools)", "(K2,3,75,Books, used)", "(K3,,,Garden)",
    ]
    assert len(read_output(prefix + "_fullOuterJoin")) == 5
    with pytest.raises(Exception):
        jobs.run_product_category_joins(spark, root, prefix)


# Made-up employee records: one exact repeat and a salary tie.
EMPLOYEES = [
    (1, "D1", 5000, "Ari"), (2, "D1", 7000, "Bo"), (3, "D2", 6000, "Cy"), (4, "D2", 9000, "Di"),
    (4, "D2", 9000, "Di"), (5, "D3", 6000, "Ed"), (6, "D3", None, "Fay"),
]


def _employees(spark):
    return spark.createDataFrame(EMPLOYEES, "emp_id long, dept_id string, salary int, emp_info string")


def test_top_paid_collapses_repeats_and_breaks_ties_by_id(spark):
    got = [(r.emp_id, r.salary) for r in employees.best_paid(_employees(spark)).collect()]
    assert got == [(3, 6000), (2, 7000), (4, 9000)]


def test_top_paid_per_department_and_stats(spark):
    ranked = sorted((r.dept_id, r.rank, r.emp_id) for r in employees.best_paid_per_department(_employees(spark), 1).collect())
    assert ranked == [("D1", 1, 2), ("D2", 1, 4), ("D3", 1, 5)]
    stats = {r.dept_id: (r.employees, r.paid, r.mean_salary, r.max_salary) for r in employees.department_stats(_employees(spark)).collect()}
    assert stats["D2"] == (2, 2, 7500.0, 9000)
    assert stats["D3"] == (2, 1, 6000.0, 6000)


def test_top_k_rejects_k_below_one(spark):
    with pytest.raises(ValueError):
        employees.best_paid(_employees(spark), 0)


def test_department_layout_keeps_each_department_in_one_sorted_partition(spark):
    many = spark.createDataFrame(
        [(i, f"D{i % 7:02d}", (i * 37) % 11 * 500 if i % 13 else None, f"n{i}") for i in range(500)],
        "emp_id long, dept_id string, salary int, emp_info string",
    )
    parts = employees.by_department(many).rdd.glom().collect()
    seen: dict[str, int] = {}
    for index, rows in enumerate(parts):
        for r in rows:
            assert seen.setdefault(r.dept_id, index) == index
        keys = [(r.dept_id, -(r.salary if r.salary is not None else -10**9), r.emp_id) for r in rows]
        assert keys == sorted(keys)
    assert sum(len(p) for p in parts) == 500


def test_merge_job_output_is_grouped_and_ordered_by_code(spark, scratch):
    rows = [(i, i % 97, f"K{i % 5}") for i in range(1, 400)]
    p = spark.createDataFrame(rows, "product_id long, price int, code string")
    c = spark.createDataFrame([(f"K{i}", f"d{i}") for i in range(5)] + [("K1", "other")], "code string, description string")
    laid_out = products.merge_layout(products.merge(p, c)).collect()
    keys = [(r.code, r.product_id, r.description) for r in laid_out]
    assert keys == sorted(keys)
    assert len(keys) == 399 + sum(1 for r in rows if r[2] == "K1")
    root = os.path.join(scratch, "tables")
    p.write.parquet(os.path.join(root, "products.parquet"))
    c.write.parquet(os.path.join(root, "categories.parquet"))
    out = os.path.join(scratch, "merged")
    jobs.run_product_category_merge(spark, root, out)
    written = read_output(out)
    assert written == [f"{pid}\t{price} {desc}" for _, pid, desc in keys for price in [pid % 97]]


def test_null_sums_render_as_empty(spark, scratch):
    from tallyframe.plans import trips

    # Made-up reports whose measures are all missing for one base.
    t = spark.createDataFrame(
        [("B9", "1/1/2015", None, None, None)], "base string, trip_date string, vehicles int, trips int, reported_at timestamp"
    )
    root = os.path.join(scratch, "tables")
    t.write.parquet(os.path.join(root, "trips.parquet"))
    out = os.path.join(scratch, "out")
    jobs.run_weekday_trip_totals(spark, root, out)
    assert read_output(out) == ["B9,THR\t,"]
    assert [tuple(r) for r in trips.strict_totals(t).collect()] == [("B9", "THR", None, None)]


def test_size_check_counts_rows_and_bytes(spark):
    dim = spark.createDataFrame([("K01", "é" * 500, 1), ("K02", None, None)], "code string, description string, n int")
    size = 2 * 3 + 1000 + 2 * 8
    assert has_at_most(dim, 2, size)
    assert not has_at_most(dim, 1, size)
    assert not has_at_most(dim, 2, size - 1)
    assert has_at_most(dim.limit(0), 0, 0)
