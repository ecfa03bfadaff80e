from fraudscope.config import OUTPUT_DIR_KEY, checkpoint_root, output_root, run_dir, shared_dir


def test_output_folders_follow_the_session(spark, tmp_path):
    root = checkpoint_root(spark)
    assert output_root(spark) == root + "/fraudscope"
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root + "/fraudscope/runs/job/")
    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path / "out"))
    try:
        assert shared_dir(spark, "models") == str(tmp_path / "out") + "/models"
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)
