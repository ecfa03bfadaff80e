from fraudscope.sources.landing import read_landed_csv


def test_landed_names_keep_spaces_and_plus_signs(spark, tmp_path):
    names = ["day 1/a b.csv", "day 1/a+b.csv", "day 1/50%.txt"]
    (tmp_path / "day 1").mkdir()
    for name in names:
        (tmp_path / name).write_text("id\n1\n")
    rows = read_landed_csv(spark, str(tmp_path), ["id"]).collect()
    assert sorted(r["_source_file"] for r in rows) == sorted(names)
