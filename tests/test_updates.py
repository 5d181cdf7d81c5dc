"""The updated product table against SQL, and a second run on its own result."""

from __future__ import annotations

import pytest

from tallyframe.plans import updates
from tallyframe.plans.landed import landed_lines
from tallyframe.session import run_folder
from tallyframe.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_views


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_update_equals_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = duckdb_views(root).sql(updates.PRODUCT_TABLE_UPDATE_SQL).fetchall()
    assert_same_rows(updates.product_table_update_job(spark, root).collect(), expected)
    assert len({row[3] for row in expected}) >= 2


def test_a_second_run_changes_nothing(spark, data_dir):
    root, output = f"{data_dir}/sf0.001", run_folder(spark, "update-test")
    lines = landed_lines(spark, root)
    first = updates.update_product_table(read_table(spark, root, "products"), lines, f"{output}/1").drop("change")
    second = updates.update_product_table(read_table(spark, f"{output}/1", "products"), lines, f"{output}/2")
    assert {row.change for row in second.select("change").distinct().collect()} == {"kept"}
    assert_same_rows(second.drop("change").collect(), first.collect())
    assert spark.read.parquet(f"{output}/1/rejected").columns == ["path", "line_no", "value"]
