import pytest

from tessera.plans import cells as plans

CASES = [
    (plans.cells_upsert, plans.CELLS_UPSERT_SQL),
    (plans.cells_lookup, plans.CELLS_LOOKUP_ALL_KEYS_SQL),
    (plans.cells_scan, plans.CELLS_SCAN_SQL),
    (plans.product_price_total, plans.PRODUCT_PRICE_TOTAL_SQL),
    (plans.price_quantity_total, plans.PRICE_QUANTITY_TOTAL_SQL),
    (plans.user_cells_put_get, plans.USER_CELLS_PUT_GET_SQL),
    (plans.cells_row_count, plans.CELLS_ROW_COUNT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, fn, sql):
    from tests.oracle import assert_matches_sql

    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, data_dir), data_dir, sql, digits=6)


def _cells(spark, rows):
    from tessera.operators.cells import CELL_SCHEMA

    return spark.createDataFrame(rows, CELL_SCHEMA)


def test_resolution_and_idempotent_upsert(spark):
    from tessera.operators import cells as ops

    # Made-up product cells with several versions, a version tie and unreadable prices.
    cells = _cells(spark, [
        ("r1", "cf", "price", "1,5", 1),
        ("r1", "cf", "price", "2.0", 3),      # newest version wins
        ("r1", "cf", "quantity", "2", 5),
        ("r1", "cf", "quantity", "3", 5),     # version tie: greater value wins
        ("r2", "cf", "price", "1,234.5", 1),  # unreadable: counts 0
        ("r3", "cf", "price", "NaN", 1),
        ("r4", "cf", "town", "Lyon", 1),      # no price: counts 0
    ])
    merged = ops.cells_upsert(cells)
    got = {(r.row_key, r.qualifier): (r.value, r.version) for r in merged.collect()}
    assert got[("r1", "price")] == ("2.0", 3) and got[("r1", "quantity")] == ("3", 5)
    again = ops.cells_upsert(merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    total = ops.price_total(cells).collect()[0]
    assert total.n_rows == 4 and total.total == pytest.approx(2.0)
    assert ops.price_quantity_total(cells).collect()[0].total == pytest.approx(6.0)
    update = _cells(spark, [("r4", "cf", "price", " 1,5\t", 9)])
    after = {(r.row_key, r.qualifier): r.value for r in ops.cells_upsert(cells, update).collect()}
    assert after[("r4", "price")] == " 1,5\t" and after[("r4", "town")] == "Lyon"
    assert ops.price_total(ops.cells_upsert(cells, update)).collect()[0].total == pytest.approx(3.5)


def test_lookup_and_scan(spark):
    from tessera.operators import cells as ops

    cells = _cells(spark, [
        ("k1", "cf", "price", "5", 1),
        ("k1", "cf", "town", "Nice", 1),
        ("k2", "cf", "colour", "red", 1),
        ("K1", "cf", "price", "7", 1),
    ])
    rows = ops.cells_lookup(cells, ["k1", "k1", "absent"]).collect()
    assert sorted((r.row_key, r.qualifier) for r in rows) == [("k1", "price"), ("k1", "town")]
    one = ops.cells_lookup(cells, ["k1", "K1"], "cf:price").collect()
    assert sorted((r.row_key, r.value) for r in one) == [("K1", "7"), ("k1", "5")]
    wide = {r.row_key: r.asDict() for r in ops.cells_scan(cells).collect()}
    assert set(wide) == {"k1", "k2", "K1"} and wide["k2"]["price"] is None and wide["k1"]["town"] == "Nice"
    assert ops.cells_row_count(cells).collect()[0].n_rows == 3
    assert [r.row_key for r in ops.cells_scan(cells, where="town = 'Nice'").collect()] == ["k1"]


def test_put_refuses_undeclared_family(spark, scratch):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from tessera.sources import cell_tables

    spark.sql(f"CREATE DATABASE IF NOT EXISTS celltest LOCATION '{scratch}/db'")
    cell_tables.create_cell_table(spark, "celltest.t", ["personal"], f"{scratch}/t")
    cells = _cells(spark, [("u1", "personal", "name", "Ann", 1), ("u1", "misc", "x", "y", 1)])
    cell_tables.put_cells(spark, "celltest.t", cells, on_undeclared="skip")
    assert [r.family for r in cell_tables.read_cells(spark, "celltest.t").collect()] == ["personal"]
    with pytest.raises((PySparkException, Py4JJavaError)):
        cell_tables.put_cells(spark, "celltest.t", cells, on_undeclared="error")
    # Replacing the table gives an empty table with the new families.
    cell_tables.create_cell_table(spark, "celltest.t", ["cf"], f"{scratch}/t2")
    assert cell_tables.read_cells(spark, "celltest.t").count() == 0
    assert cell_tables.get_row(spark, "celltest.t", "u1").count() == 0


def test_number_rows_is_a_dense_total_order(spark):
    from tessera.operators.cells import number_rows

    rows = [(None, "b"), ("a", None), ("a", "a"), ("b", "a"), ("a", "a")] * 7
    df = spark.createDataFrame(rows, "x string, y string").repartition(5)
    out = number_rows(df, ["x", "y"], width=4).orderBy("row_key").collect()
    assert [r.row_key for r in out] == [f"{i:04d}" for i in range(1, 36)]
    keys = [(r.x is not None, r.x or "", r.y is not None, r.y or "") for r in out]
    assert keys == sorted(keys)


def test_bulk_load_file(spark, scratch):
    from tessera.sources import cell_tables

    # Made-up purchase lines: a full line, a short line, an empty field, a line with too
    # many fields, a line with no key, CRLF endings.
    path = f"{scratch}/products.csv"
    with open(path, "w", newline="") as f:
        f.write("k1,2012-01-01,09:00,Paris,Toys,1,5,Visa\r\nk2,2012-01-02\r\nk3,,10:00\nk4,a,b,c,d,e,f,g,h\n,2012-01-03\n")
    cols = ["ROW_KEY", "cf:date", "cf:time", "cf:town", "cf:product", "cf:price", "cf:quantity", "cf:payment"]
    cells = {(r.row_key, r.qualifier): r.value for r in cell_tables.read_cells_file(spark, path, cols).collect()}
    assert cells[("k1", "payment")] == "Visa" and cells[("k1", "price")] == "1"
    assert {k for k in cells if k[0] == "k2"} == {("k2", "date")}
    assert cells[("k3", "date")] == "" and cells[("k3", "time")] == "10:00"
    assert not any(k[0] in ("k4", "") for k in cells)


def purchase_file(scratch):
    # Made-up purchase lines: a carriage return, a key used again, no comma, no key, a price cut
    # in two by its comma, missing fields, a key with a blank, an empty value and an empty line.
    lines = [
        "8,2012-01-01,09:00,Lyon,Toys,12.5,Visa\r", "8,2012-01-02,09:00,Arles,Toys, 2 ,Visa", "no comma", ",2012-01-01,09:00,Lyon,Toys,1,Visa",
        "9,2012-01-01,09:00,Lyon,Toys,1,234,Visa", "10,2012-01-01,09:00", "8 ,,,,,abc,", "",
    ]
    with open(f"{scratch}/purchases.csv", "w", newline="") as f:
        f.write("\n".join(lines))
    return f"{scratch}/purchases.csv"


def test_purchase_files_become_cells(spark, scratch):
    from tessera.plans import cells as plans

    got = {(r.row_key, r.qualifier): r.value for r in plans.cells_import_file(spark, purchase_file(scratch)).collect()}
    assert got == {
        ("8", "date"): "2012-01-02", ("8", "time"): "09:00", ("8", "town"): "Lyon", ("8", "product"): "Toys", ("8", "price"): "12.5", ("8", "payment"): "Visa",
        ("10", "date"): "2012-01-01", ("10", "time"): "09:00",
        **{("8 ", q): "" for q in ("date", "time", "town", "product", "payment")}, ("8 ", "price"): "abc",
    }


def test_totals_come_from_before_the_change(spark, scratch):
    from tessera.plans import cells as plans

    path = purchase_file(scratch)
    totals, row = plans.product_store_run(spark, path)
    assert {r.qualifier: r.value for r in row.collect()} == {"date": "2012-01-02", "time": "09:00", "town": "New york", "product": "Toys", "price": "12.5", "payment": "Visa"}
    assert tuple(totals.first()) == (3, 12.5)
    totals, row = plans.product_store_run(spark, path, "new", "Nice")
    assert [(r.row_key, r.qualifier, r.value) for r in row.collect()] == [("new", "town", "Nice")]
    assert tuple(totals.first()) == (3, 12.5)
