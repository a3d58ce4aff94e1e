"""Stages from raw documents to training sequences, on rows made up for these tests."""

import random

from corpus_pipeline import cut_repeats, drop_near_duplicates, keep_good

COLUMNS = "doc_id long, text string, n_chars long"


def words(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(size))


def test_cutting_repeats_keeps_the_layout_of_all_other_text(spark):
    shared = words(1, 20)
    texts = [
        f"  Title\n\n\tfirst  line\n{shared}\n",
        "def f():\n    return 1\n\n\nclean \u00e9\r\n",
        f"One.\n\n{shared}\n    Two\n  three {shared} four\n\n{shared}\n",
        f" {shared}\n",
        " \n ",
        None,
    ]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    found = {r.doc_id: r for r in cut_repeats(spark, docs, "").collect()}
    assert {i: r.text for i, r in found.items()} == {0: texts[0], 1: texts[1], 2: "One.\n\n    Two\n  three four\n"}
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d, e = (words(seed, 60) for seed in range(5))
    rows = [(None, a), (None, b), (1, c), (1, d), (0, d), (None, c), (2, e), (2, e), (None, None), (3, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], COLUMNS)
    found = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(None, a), (None, b), (1, c), (0, d), (2, e), (3, "")], key=str)


def test_choosing_the_rows_that_stay_broadcasts_no_table(spark, capsys):
    docs = spark.createDataFrame([(i, words(i, 60), 0) for i in range(5)], COLUMNS)
    drop_near_duplicates(spark, docs, "").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_columns_named_like_results_keep_their_values(spark, tmp_path):
    columns = "doc_id long, text string, n_chars long, score string, n_words string, Predicted string, n_removed string"
    rows = [(i, words(i, 30), 0, "a", "b", "c", "d") for i in range(3)]
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (keep_good, cut_repeats, drop_near_duplicates):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert sorted((r[0], r[1], *r[3:]) for r in found.collect()) == [(r[0], r[1], *r[3:]) for r in rows]


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (keep_good, drop_near_duplicates, cut_repeats):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns and found.count() == 0
