from skytrack.session import REQUIRED_CONF, checkpoint_root, configure, work_dir


def test_configure_pins_utc_and_adaptive_execution(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value


def test_work_dirs_are_new_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "store"), work_dir(spark, "store")
    assert a != b and a.startswith(root) and b.startswith(root)
