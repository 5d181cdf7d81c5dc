"""Employee records: de-duplication, department statistics, rankings and layouts.

Table ``employees(emp_id, dept_id, salary, emp_info)``; repeated records are exact
copies and one department can hold a fifth of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.aggregates import distinct_rows
from tallyframe.operators.ranking import clustered, top_k, top_k_per_group
from tallyframe.sources.tables import read_table

TOP_PAID_K = 3
COLUMNS = ["emp_id", "dept_id", "salary", "emp_info"]


def _employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees").select(*COLUMNS)


def department_stats(employees: DataFrame) -> DataFrame:
    """``dept_id, employees, paid, mean_salary, max_salary`` over distinct records."""
    return distinct_rows(employees).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("salary").alias("paid"),
        F.avg("salary").alias("mean_salary"),
        F.max("salary").alias("max_salary"),
    )


def best_paid_per_department(employees: DataFrame, k: int = TOP_PAID_K) -> DataFrame:
    """``dept_id, rank, emp_id, salary, emp_info``: the k best-paid distinct records per department."""
    paid = distinct_rows(employees).filter(F.col("salary").isNotNull())
    ranked = top_k_per_group(
        paid, "dept_id", k, [F.col("salary").desc(), F.col("emp_id").asc(), F.col("emp_info").asc()]
    )
    return ranked.select("dept_id", "rank", "emp_id", "salary", "emp_info")


def best_paid(employees: DataFrame, k: int = TOP_PAID_K) -> DataFrame:
    """The k best-paid distinct records, listed by ascending salary then id."""
    paid = distinct_rows(employees).filter(F.col("salary").isNotNull())
    order = [F.col("salary").desc(), F.col("emp_id").asc(), F.col("dept_id").asc(), F.col("emp_info").asc()]
    return top_k(paid, k, order).orderBy(F.col("salary").asc(), F.col("emp_id").asc())


def by_department(employees: DataFrame) -> DataFrame:
    """Each department's rows in one partition, by salary descending (NULL last), then id."""
    return clustered(employees, "dept_id", [F.col("salary").desc_nulls_last(), F.col("emp_id").asc()])


SALARY_BAND_WIDTH = 5000


def salary_bands(employees: DataFrame, width: int = SALARY_BAND_WIDTH) -> DataFrame:
    """``dept_id, band_start, employees``: distinct paid records per department and salary band.

    A band holds salaries from ``band_start`` up to ``band_start + width``; records without a
    salary are left out.
    """
    paid = distinct_rows(employees).filter(F.col("salary").isNotNull())
    band = (F.floor(F.col("salary") / width) * width).cast("int")
    return paid.groupBy("dept_id", band.alias("band_start")).agg(F.count(F.lit(1)).alias("employees"))


# --- queries over a folder of tables -----------------------------------------------------


def distinct_employee_records(spark: SparkSession, root: str) -> DataFrame:
    """Employee records with exact repeated rows collapsed."""
    return distinct_rows(_employees(spark, root))


def department_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Head count and salary statistics per department over distinct records."""
    return department_stats(_employees(spark, root))


def top_paid_per_department(spark: SparkSession, root: str) -> DataFrame:
    """The three best-paid employees of every department."""
    return best_paid_per_department(_employees(spark, root))


def top_paid_employees_job(spark: SparkSession, root: str) -> DataFrame:
    """The three best-paid distinct records, in ascending salary order."""
    return best_paid(_employees(spark, root))


def employee_salary_bands(spark: SparkSession, root: str) -> DataFrame:
    """Head count per department and salary band of 5,000 over distinct records."""
    return salary_bands(_employees(spark, root))


def employees_sorted_within_dept(spark: SparkSession, root: str) -> DataFrame:
    """Records laid out by department, each ordered by salary descending, for sort-merge consumers."""
    return by_department(_employees(spark, root))


# --- DuckDB SQL stating the same results (tables as views) ------------------------------

_DISTINCT = "records AS (SELECT DISTINCT emp_id, dept_id, salary, emp_info FROM employees)"

DISTINCT_EMPLOYEE_RECORDS_SQL = f"WITH {_DISTINCT} SELECT * FROM records"

DEPARTMENT_SALARY_STATS_SQL = f"""
WITH {_DISTINCT}
SELECT dept_id, count(*)::BIGINT AS employees, count(salary)::BIGINT AS paid,
       avg(salary) AS mean_salary, max(salary) AS max_salary
FROM records GROUP BY dept_id
"""

TOP_PAID_PER_DEPARTMENT_SQL = f"""
WITH {_DISTINCT},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_id, emp_info) AS rank
    FROM records WHERE salary IS NOT NULL)
SELECT dept_id, rank::INTEGER AS rank, emp_id, salary, emp_info FROM ranked WHERE rank <= 3
"""

TOP_PAID_EMPLOYEES_JOB_SQL = f"""
WITH {_DISTINCT}
SELECT * FROM records WHERE salary IS NOT NULL ORDER BY salary DESC, emp_id, dept_id, emp_info LIMIT 3
"""

EMPLOYEES_SORTED_WITHIN_DEPT_SQL = "SELECT emp_id, dept_id, salary, emp_info FROM employees"

EMPLOYEE_SALARY_BANDS_SQL = f"""
WITH {_DISTINCT}
SELECT dept_id, (floor(salary / 5000) * 5000)::INTEGER AS band_start, count(*)::BIGINT AS employees
FROM records WHERE salary IS NOT NULL GROUP BY 1, 2
"""
