"""Employee report jobs over the ``employees`` and ``departments`` tables.

``staff_report_run`` produces all ten reports and stores the departments that employ
women. The ``*_SQL`` constants state each report in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import employees as ops
from tessera.plans.concurrent import run_all
from tessera.session import fresh_path
from tessera.sources.delimited import delimited_sink, delimited_scan
from tessera.sources.tables import read_table

_T = "trim({c}, ' ' || chr(9))"


def _int_sql(c: str) -> str:
    t = _T.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


CLEAN_EMPLOYEES_SQL = f"""
SELECT {_T.format(c='employee_id')} AS employee_id, {_T.format(c='name')} AS name,
       {_T.format(c='gender')} AS gender, {_int_sql('salary')} AS salary,
       {_int_sql('dept_id')} AS dept_id, {_T.format(c='city')} AS city
FROM employees"""

AVG_SALARY_BY_DEPARTMENT_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT d.dept_name, a.avg_salary FROM
  (SELECT dept_id, AVG(salary) AS avg_salary FROM e GROUP BY dept_id) a
  JOIN departments d ON a.dept_id = d.dept_id"""

HEADCOUNT_BY_DEPARTMENT_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT d.dept_name, a.n FROM
  (SELECT dept_id, COUNT(*) AS n FROM e GROUP BY dept_id) a
  JOIN departments d ON a.dept_id = d.dept_id"""

EMPLOYEES_WITH_DEPARTMENT_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT e.name, e.gender, d.dept_name FROM e JOIN departments d ON e.dept_id = d.dept_id"""

TOP_SALARY_DEPARTMENT_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT DISTINCT d.dept_name, e.salary FROM e JOIN departments d ON e.dept_id = d.dept_id
WHERE e.salary = (SELECT MAX(salary) FROM e)"""

LARGEST_DEPARTMENT_SQL = f"""
WITH h AS ({HEADCOUNT_BY_DEPARTMENT_SQL})
SELECT dept_name, n FROM h WHERE n = (SELECT MAX(n) FROM h)"""

DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT dept_name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.dept_id = d.dept_id)"""


def high_earners_sql(above: int = 60000) -> str:
    return f"WITH e AS ({CLEAN_EMPLOYEES_SQL}) SELECT * FROM e WHERE salary > {above}"


EMPLOYEE_COUNT_SQL = "SELECT COUNT(*) AS n_employees FROM employees"

EMPLOYEES_IN_PARIS_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL}) SELECT * FROM e WHERE regexp_full_match(city, 'Paris')"""

SALARY_BY_CITY_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT city, CAST(SUM(salary) AS BIGINT) AS total_salary FROM e GROUP BY city"""

DEPARTMENTS_WITH_WOMEN_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT d.dept_name FROM departments d
WHERE d.dept_id IN (SELECT dept_id FROM e WHERE gender = 'Female')"""


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "departments")


def avg_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known salary per department that has employees."""
    return ops.avg_salary_by_department(*_both(spark, data_dir))


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows per department that has employees."""
    return ops.headcount_by_department(*_both(spark, data_dir))


def employees_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's name and gender with the department name."""
    return ops.employees_with_department(*_both(spark, data_dir))


def top_salary_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department(s) of the best-paid employee."""
    return ops.top_salary_department(*_both(spark, data_dir))


def largest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department(s) with the most employees, ties kept."""
    return ops.largest_department(*_both(spark, data_dir))


def departments_without_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments no employee belongs to."""
    employees, departments = _both(spark, data_dir)
    return ops.departments_without_employees(departments, employees)


def high_earners(spark: SparkSession, data_dir: str, above: int = 60000) -> DataFrame:
    """Employees paid strictly more than ``above``."""
    return ops.high_earners(read_table(spark, data_dir, "employees"), above)


def employee_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of employee rows."""
    return ops.employee_count(read_table(spark, data_dir, "employees"))


def employees_in_city(spark: SparkSession, data_dir: str, pattern: str = "Paris") -> DataFrame:
    """Employees whose whole trimmed city matches ``pattern``."""
    return ops.employees_in_city(read_table(spark, data_dir, "employees"), pattern)


def salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total known salary per trimmed city."""
    return ops.salary_by_city(read_table(spark, data_dir, "employees"))


def run_staff_reports(
    employees: DataFrame, departments: DataFrame, out_dir: str
) -> dict[str, str]:
    """Writes the ten employee reports and the departments employing women, each as
    headerless tab-separated text in its own folder under ``out_dir``. Returns the
    folder of each output by name.

    The employees are cleaned once and stored as Parquet under ``out_dir``; every report
    reads that table (with column pruning) instead of re-parsing the raw text, and the
    reports are written concurrently.
    """
    spark = employees.sparkSession
    cleaned_path = f"{out_dir}/_cleaned_employees"
    ops.clean(employees).write.mode("errorifexists").parquet(cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    outputs = {
        "avg_salary_by_department": ops.avg_salary_by_department(cleaned, departments, cleaned=True),
        "headcount_by_department": ops.headcount_by_department(cleaned, departments, cleaned=True),
        "employees_with_department": ops.employees_with_department(cleaned, departments, cleaned=True),
        "top_salary_department": ops.top_salary_department(cleaned, departments, cleaned=True),
        "largest_department": ops.largest_department(cleaned, departments, cleaned=True),
        "departments_without_employees": ops.departments_without_employees(departments, cleaned, cleaned=True),
        "high_earners": ops.high_earners(cleaned, cleaned=True),
        "employee_count": ops.employee_count(cleaned),
        "employees_in_city": ops.employees_in_city(cleaned, cleaned=True),
        "salary_by_city": ops.salary_by_city(cleaned, cleaned=True),
        "departments_with_women": ops.departments_with_gender(cleaned, departments, "Female", cleaned=True),
    }
    paths = {name: f"{out_dir}/{name}" for name in outputs}
    run_all({name: (lambda df=df, p=paths[name]: delimited_sink(df, p, sep="\t")) for name, df in outputs.items()})
    return paths


def staff_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the whole employee report and returns the stored departments employing women,
    read back from their output file."""
    out = out_dir or fresh_path(spark, "staff_report")
    paths = run_staff_reports(*_both(spark, data_dir), out)
    return delimited_scan(spark, paths["departments_with_women"], "dept_name string", sep="\t", trim=False)
