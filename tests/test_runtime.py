"""Tables written between the steps of a job."""

import time

from pyspark.sql import functions as F

from issuer_registry.runtime import SHUFFLE_CLEANUP, cut_lineage


def test_a_written_step_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    setting = spark.conf.get(SHUFFLE_CLEANUP)
    rows = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "cleanup")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert rows.agg(F.sum("count")).first()[0] == 1000
