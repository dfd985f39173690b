"""Pipeline stages on tables with repeated and missing ids and with columns named like the operators' own."""

import pytest

import corpus_pipeline

LEAK = " ".join(f"item{k}" for k in range(30))


@pytest.fixture
def root(spark, tmp_path):
    # Made-up benchmark and labels.
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_only_rows_that_leak_are_dropped(spark, root):
    rows = [(1, "clean words"), (1, f"before {LEAK} after"), (None, LEAK), (None, "clean too"), (2, None), (3, LEAK), (3, LEAK)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "clean words"), (None, "clean too"), (2, None)], key=str)


def test_every_stage_keeps_columns_named_like_its_own(spark, root):
    names = ["row", "row_number", "number", "toxicity", "toxic_sentences", "spans", "proposals", "ids", "component_id", "w"]
    docs = spark.createDataFrame([(1, "write to a.b@example.org", *names), (2, "some other text", *names)],
                                 "doc_id long, text string, " + ", ".join(f"{c} string" for c in names))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, root)
        found = {r.doc_id: r for r in result.collect()}
        assert found.keys() == {1, 2}, name
        if name != "token ids":
            assert result.columns == docs.columns and all(found[1][c] == c for c in names), name
            assert ("example" in found[1].text) == (name != "personal data")
            assert stage(spark, docs.limit(0), root).count() == 0
    assert found[1].spans == "spans" and found[1].n_tokens * 4 == len(found[1].ids)
