import os

from tessera.__main__ import main
from tessera.jobs import JOBS


def test_list_and_run(spark, sf01, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    out = f"{scratch}/revenue"
    assert main(["run", "revenue_by_city", sf01, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["revenue_by_city"](spark, sf01).count()
    over = f"{scratch}/over"
    assert main(["run", "clients_over_nights", sf01, "--param", "above=30", "--out", over]) == 0
    assert spark.read.parquet(over).count() == JOBS["clients_over_nights"](spark, sf01, above=30).count()


def test_file_commands(spark, scratch):
    # Made-up text and cell files.
    os.makedirs(f"{scratch}/books")
    with open(f"{scratch}/books/a.txt", "w") as f:
        f.write("to be or not to be\n")
    assert main(["word-count", f"{scratch}/books", f"{scratch}/counts"]) == 0
    counts = dict(line.split("\t") for r in spark.read.text(f"{scratch}/counts").collect() for line in [r.value])
    assert counts == {"to": "2", "be": "2", "or": "1", "not": "1"}
    with open(f"{scratch}/cells.csv", "w") as f:
        f.write("k1,2012-01-01,1.5\nk2,,x,extra\n")
    assert main(["import-cells", f"{scratch}/cells.csv", "ROW_KEY,cf:date,cf:price", "--out", f"{scratch}/cells"]) == 0
    assert sorted((r.row_key, r.qualifier) for r in spark.read.parquet(f"{scratch}/cells").collect()) == [("k1", "date"), ("k1", "price")]


def test_every_registered_job_runs_on_the_smallest_sample(spark, data_root):
    failures = []
    for name, job in sorted(JOBS.items()):
        try:
            job(spark, f"{data_root}/sf0.001").write.format("noop").mode("overwrite").save()
        except Exception as e:  # report every failing job together
            failures.append(f"{name}: {str(e)[:200]}")
    assert not failures, "\n".join(failures)
