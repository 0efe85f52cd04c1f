from starforge.session import checkpoint_root, scaled_conf, work_dir


def test_scaled_conf_sizes_partitions_from_input():
    conf = scaled_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024 * 1024)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)
    small = scaled_conf(10 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
