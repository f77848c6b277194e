"""Every stage of the corpus pipeline on small made-up documents, odd rows and an empty table included."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    junk = [" ".join(w + "$$$" for w in rng.choices(words, k=60)) for _ in range(20)]
    item = " ".join(rng.choices(words, k=15))
    texts += [f"{texts[0]} {item} {texts[1]}", texts[5], f"{texts[7]} write to ada@example.org"]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate([*texts, *junk])]
    rows += [(900, None, None, None, None), (901, "", "en", "s", 0), rows[3], (None, texts[9] + " more", "en", None, 1)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 63), 0) for i in range(83)] + [(900, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, item


def test_stages_keep_columns_and_do_their_work(spark, tables):
    folder, item = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    for name in list(results)[:-1]:
        assert results[name].columns == docs.columns, name
    rows = {name: result.collect() for name, result in results.items()}
    kept = {r["doc_id"] for r in rows["quality classifier"]}
    assert len(kept & set(range(63))) >= 60 and len(kept & set(range(63, 83))) <= 2
    distinct = {r["doc_id"] for r in rows["near-duplicate removal"]}
    assert 5 in distinct and 61 not in distinct and 900 in distinct
    assert not [r for r in rows["benchmark decontamination"] if item in (r["text"] or "")]
    assert not [r for r in rows["personal data removal"] if "ada@" in (r["text"] or "")]
    for name in ("benchmark decontamination", "personal data removal", "token encoding"):
        assert len(rows[name]) == docs.count(), name


def test_stages_take_an_empty_table(spark, tables):
    none = spark.createDataFrame([], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables[0]).count() == 0, name
