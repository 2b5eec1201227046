"""Stored intermediate tables leave no shuffle files behind."""

import time

from dimstore.session import saved_and_freed


def test_shuffles_of_a_stored_table_are_freed(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    stored = saved_and_freed(spark.range(1000).selectExpr("id % 7 AS k").repartition(4, "k"), "freed")
    until = time.time() + 20
    while shuffle_files() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert stored.count() == 1000
