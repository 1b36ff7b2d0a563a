"""Staff jobs: departments with their nested employee lists, salary summaries
per department and people listed in several departments.

Table: ``employees(department_id, department_name, first_name, last_name, email,
salary)``, one row per person and department; a person is identified by email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.columns import truncated_mean
from lodestar.sources.tables import read_table


def nest_employees(employees: DataFrame) -> DataFrame:
    """One row per department: a ``department`` struct and its sorted ``employees`` array.

    The array holds one struct per employee row, values unchanged and nulls
    kept, sorted by first name, last name, email and salary with nulls first.
    Each department's list is one output value, so it is built in one task; the
    lists are gathered with a partial aggregate first, so each task ships one
    part-list per department rather than single rows.
    """
    person = F.struct("first_name", "last_name", "email", "salary")
    return employees.groupBy("department_id", "department_name").agg(
        F.sort_array(F.collect_list(person)).alias("employees")).select(
        F.struct(F.col("department_id").alias("id"), F.col("department_name").alias("name")).alias("department"),
        "employees")


def run_nest_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return nest_employees(read_table(spark, data_dir, "employees"))


def department_salary_summary(employees: DataFrame) -> DataFrame:
    """Per department: members, members with a salary, salary total and truncated mean."""
    return employees.groupBy("department_id", "department_name").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count("salary").alias("n_salaries"),
        F.sum("salary").alias("total_salary"),
        truncated_mean(F.sum("salary"), F.count("salary")).alias("avg_salary"))


DEPARTMENT_SALARY_SUMMARY_SQL = """
SELECT department_id, department_name, count(*) AS n_members, count(salary) AS n_salaries,
       CAST(SUM(salary) AS BIGINT) AS total_salary,
       CASE WHEN count(salary) > 0 THEN CAST(trunc(SUM(salary) / count(salary)) AS BIGINT) END AS avg_salary
FROM employees GROUP BY department_id, department_name
"""


def run_department_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_salary_summary(read_table(spark, data_dir, "employees"))


def multi_department_employees(employees: DataFrame) -> DataFrame:
    """People (by exact email) in at least two distinct departments, with the sorted department ids."""
    return (employees.groupBy("email").agg(F.sort_array(F.collect_set("department_id")).alias("department_ids"))
            .select("email", F.size("department_ids").cast("bigint").alias("n_departments"), "department_ids")
            .where(F.col("n_departments") >= 2))


MULTI_DEPARTMENT_EMPLOYEES_SQL = """
SELECT email, count(DISTINCT department_id) AS n_departments, list_sort(list(DISTINCT department_id)) AS department_ids
FROM employees GROUP BY email HAVING count(DISTINCT department_id) >= 2
"""


def run_multi_department_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_department_employees(read_table(spark, data_dir, "employees"))
