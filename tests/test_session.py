from pathlib import Path

from ridematch.llm.stored import stored
from ridematch.session import shuffles_freed


def test_stored_table_leaves_no_shuffle_files(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {f for d in manager.localDirsString() for f in Path(d).rglob("shuffle_*")}

    held = shuffle_files()
    table = stored(spark.range(1000).repartition(7))
    assert not shuffle_files() - held
    assert table.count() == 1000
    with shuffles_freed(spark):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == before
