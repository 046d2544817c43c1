from smallarea.session import checkpoint_dir, scratch_path


def test_checkpoints_go_to_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    folder = checkpoint_dir(spark)
    assert configured.rstrip("/") in folder
    assert checkpoint_dir(spark) == folder


def test_scratch_folders_are_unique_and_inside_the_checkpoint_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_dir(spark).rstrip("/") + "/smallarea-x-")
