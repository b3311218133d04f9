"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import corpus_pipeline


def prose(name):
    return " ".join(f"{name}{a}{b}" for a in "abcdef" for b in "ghijkl")


def test_rows_are_kept_or_dropped_by_their_own_text(spark, tmp_path):
    item = "the quick brown fox jumps over the lazy dog while seven wizards mix potions"
    rows = [
        (None, prose("unnamed"), 0),
        (1, prose("copied"), 1),
        (1, prose("copied"), 1),
        (2, prose("copied") + " tail", 2),
        (None, prose("copied"), 3),
        (3, prose("clean"), 4),
        (3, "too short", 5),
        (4, prose("fine"), 6),
        (4, prose("leaking") + " " + item, 7),
        (None, prose("unsafe") + " " + item, 8),
    ]
    docs = spark.createDataFrame([(i, t, "host", n) for i, t, n in rows], "doc_id long, text string, source string, row int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "source", "row"]
        left.append(sorted(r.row for r in docs.collect()))
    assert left == [[0, 1, 1, 2, 3, 4, 6, 7, 8], [0, 1, 4, 6, 7, 8], [0, 1, 4, 6]]
