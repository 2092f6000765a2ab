import pytest

from tessera.plans import employees as plans

CASES = [
    (plans.avg_salary_by_department, plans.AVG_SALARY_BY_DEPARTMENT_SQL),
    (plans.headcount_by_department, plans.HEADCOUNT_BY_DEPARTMENT_SQL),
    (plans.employees_with_department, plans.EMPLOYEES_WITH_DEPARTMENT_SQL),
    (plans.top_salary_department, plans.TOP_SALARY_DEPARTMENT_SQL),
    (plans.largest_department, plans.LARGEST_DEPARTMENT_SQL),
    (plans.departments_without_employees, plans.DEPARTMENTS_WITHOUT_EMPLOYEES_SQL),
    (plans.high_earners, plans.high_earners_sql()),
    (plans.employee_count, plans.EMPLOYEE_COUNT_SQL),
    (plans.employees_in_city, plans.EMPLOYEES_IN_PARIS_SQL),
    (plans.salary_by_city, plans.SALARY_BY_CITY_SQL),
    (plans.staff_report_run, plans.DEPARTMENTS_WITH_WOMEN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, fn, sql):
    from tests.oracle import assert_matches_sql

    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, data_dir), data_dir, sql)


def test_edge_rows(spark):
    from tessera.operators import employees as ops

    # Made-up staff rows: padding, a salary of exactly 60000, a tie at the top salary,
    # Paris-Sud against the pattern Paris, a NULL id, an unknown department.
    rows = [
        ("E1", "Ann ", "Female", " 70000 ", " 101", " Paris ", "FR"),
        ("E2", "Bob", "Male", "60000", "102", "Paris-Sud", "FR"),
        (None, "Cid", "female", "70000", "999", "paris", "FR"),
        ("E4", "Dee", "F", "NA", None, "Lyon", "FR"),
        ("E5", "Eve", "Female ", "55000.50", "101", "Lyon", "FR"),
    ]
    emp = spark.createDataFrame(rows, "employee_id string, name string, gender string, salary string, dept_id string, city string, country string")
    dept = spark.createDataFrame([(101, "Ventes"), (102, "Achats"), (103, "Vide")], "dept_id int, dept_name string")
    assert {r.name for r in ops.high_earners(emp).collect()} == {"Ann", "Cid"}
    assert [r.name for r in ops.employees_in_city(emp).collect()] == ["Ann"]
    assert {tuple(r) for r in ops.top_salary_department(emp, dept).collect()} == {("Ventes", 70000)}
    assert {r.dept_name for r in ops.departments_without_employees(dept, emp).collect()} == {"Vide"}
    assert {r.dept_name for r in ops.departments_with_gender(emp, dept).collect()} == {"Ventes"}
    assert ops.employee_count(emp.limit(0)).collect()[0].n_employees == 0
    assert {tuple(r) for r in ops.largest_department(emp, dept).collect()} == {("Ventes", 2)}
