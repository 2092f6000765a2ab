"""Employee and department reports.

Employees arrive as untyped text: fields padded with blanks, salaries such as ``NA`` or
``55000.50``, unknown or missing department ids, and an extra seventh field. ``clean``
trims every field and types salary and department id; every report starts from it, or
takes already cleaned rows when called with ``cleaned=True``. Aggregates run per
``dept_id`` before the join with the small department list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import int_or_null, strip_blanks

CLEAN_COLUMNS = ["employee_id", "name", "gender", "salary", "dept_id", "city"]


def clean(employees: DataFrame) -> DataFrame:
    """Trimmed fields; salary and dept_id as integers (NULL unless integer text). The
    seventh field is dropped; repeated rows are kept."""
    return employees.select(
        strip_blanks(F.col("employee_id")).alias("employee_id"),
        strip_blanks(F.col("name")).alias("name"),
        strip_blanks(F.col("gender")).alias("gender"),
        int_or_null(F.col("salary")).alias("salary"),
        int_or_null(F.col("dept_id")).alias("dept_id"),
        strip_blanks(F.col("city")).alias("city"),
    )


def _cleaned(employees: DataFrame, cleaned: bool) -> DataFrame:
    return employees if cleaned else clean(employees)


def _names(departments: DataFrame) -> DataFrame:
    return departments.select("dept_id", "dept_name")


def avg_salary_by_department(employees: DataFrame, departments: DataFrame, cleaned: bool = False) -> DataFrame:
    """Mean known salary per department, for departments that have employees."""
    per_dept = _cleaned(employees, cleaned).groupBy("dept_id").agg(F.avg("salary").alias("avg_salary"))
    return per_dept.join(_names(departments), "dept_id").select("dept_name", "avg_salary")


def headcount_by_department(employees: DataFrame, departments: DataFrame, cleaned: bool = False) -> DataFrame:
    """Employee rows per department, for departments that have employees."""
    per_dept = _cleaned(employees, cleaned).groupBy("dept_id").agg(F.count(F.lit(1)).alias("n_employees"))
    return per_dept.join(_names(departments), "dept_id").select("dept_name", "n_employees")


def employees_with_department(employees: DataFrame, departments: DataFrame, cleaned: bool = False) -> DataFrame:
    """Each employee's name and gender with the department name (inner join)."""
    return (
        _cleaned(employees, cleaned)
        .join(_names(departments), "dept_id")
        .select("name", "gender", "dept_name")
    )


def top_salary_department(employees: DataFrame, departments: DataFrame, cleaned: bool = False) -> DataFrame:
    """Departments of the best-paid employee, one row per tied department.

    The top salary is a one-row aggregate; joining on it keeps only the top earners, whose
    department ids are made distinct before the name lookup.
    """
    staff = _cleaned(employees, cleaned)
    top = staff.agg(F.max("salary").alias("salary")).where(F.col("salary").isNotNull())
    depts = staff.join(F.broadcast(top), "salary").select("dept_id", "salary").distinct()
    return depts.join(_names(departments), "dept_id").select("dept_name", "salary").distinct()


def largest_department(employees: DataFrame, departments: DataFrame, cleaned: bool = False) -> DataFrame:
    """Departments with the most employees, keeping ties."""
    counts = headcount_by_department(employees, departments, cleaned)
    top = counts.agg(F.max("n_employees").alias("n_employees"))
    return counts.join(F.broadcast(top), "n_employees").select("dept_name", "n_employees")


def departments_without_employees(departments: DataFrame, employees: DataFrame, cleaned: bool = False) -> DataFrame:
    """Departments that no employee's department id names."""
    used = _cleaned(employees, cleaned).select("dept_id").where(F.col("dept_id").isNotNull()).distinct()
    return departments.join(used, "dept_id", "left_anti").select("dept_name")


def high_earners(employees: DataFrame, above: int = 60000, cleaned: bool = False) -> DataFrame:
    """Employees paid strictly more than ``above``."""
    return _cleaned(employees, cleaned).where(F.col("salary") > F.lit(above))


def employee_count(employees: DataFrame) -> DataFrame:
    """Number of employee rows; 0 for empty input."""
    return employees.agg(F.count(F.lit(1)).alias("n_employees"))


def employees_in_city(employees: DataFrame, pattern: str = "Paris", cleaned: bool = False) -> DataFrame:
    """Employees whose whole trimmed city matches the regular expression ``pattern``."""
    return _cleaned(employees, cleaned).where(F.col("city").rlike(f"\\A(?:{pattern})\\z"))


def salary_by_city(employees: DataFrame, cleaned: bool = False) -> DataFrame:
    """Total known salary per trimmed city (case kept; NULL city is its own row)."""
    return (
        _cleaned(employees, cleaned)
        .groupBy("city")
        .agg(F.sum("salary").cast("bigint").alias("total_salary"))
    )


def departments_with_gender(
    employees: DataFrame, departments: DataFrame, gender: str = "Female", cleaned: bool = False
) -> DataFrame:
    """Names of departments with at least one employee of the given trimmed gender."""
    ids = (
        _cleaned(employees, cleaned)
        .where(F.col("gender") == F.lit(gender))
        .select("dept_id")
        .distinct()
    )
    return _names(departments).join(ids, "dept_id", "left_semi").select("dept_name")
