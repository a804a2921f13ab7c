import os

from firesight.sources.versions import current_version, write_version


def test_replacing_a_table_adds_a_version_and_keeps_the_old(spark, tmp_path):
    path = str(tmp_path / "table")
    assert current_version(spark, path) is None
    first = write_version(spark.range(3).write, path)
    second = write_version(spark.range(5).write, path)
    assert current_version(spark, path) == second
    assert spark.read.parquet(current_version(spark, path)).count() == 5
    assert os.path.isdir(first) and spark.read.parquet(first).count() == 3
