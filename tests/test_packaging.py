import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_python_steps_run_without_the_package_on_workers(tmp_path):
    # Only the driver process can import the package (sys.path); the Python workers start
    # in another folder and must still run the map/reduce and UDF steps.
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from tessera.operators import mapreduce
        from tessera.sources.users_json import json_users_ingest
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(tmp_path / "shared")!r}).getOrCreate())
        lines = spark.createDataFrame([("a b a",), ("b",)], "line string")
        out = mapreduce.python_map_reduce(lines, mapreduce.whitespace_mapper, mapreduce.sum_reducer,
                                          combiner=mapreduce.sum_reducer)
        assert sorted(map(tuple, out.collect())) == [("a", 2), ("b", 2)]
        users = spark.createDataFrame([("f", 1, "{{'_id': 1, 'movies': None}}")], "source_file string, line_no bigint, line string")
        assert json_users_ingest(users, materialize=False)[0].count() == 1
        print("ok")
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.stdout.strip().endswith("ok"), done.stderr[-2000:]
