from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import simhash
from claimlens.llm.support import saved


def test_stages_take_effect_and_clean_documents_stay(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    kept = {name: None for name, _ in corpus_pipeline.STAGES}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, saved(stage(spark, docs, sf_mid))
        assert docs.columns == before.columns
        kept[name] = docs.count()
        assert docs.select("doc_id").distinct().join(before, "doc_id", "left_anti").count() == 0
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    assert 0.8 * 1000 < kept["toxicity"] < 1000 - 0.5 * labels.where("toxic = 1").count()
    assert 0.98 * kept["toxicity"] <= kept["language"] <= kept["toxicity"]
    assert kept["near-duplicates"] < kept["language"]
    assert docs.groupBy("doc_id").count().where("count > 2").isEmpty()


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (2, "A b  c d"), (9, "something else entirely"), (9, "something else entirely"),
                                  (None, "lost its id"), (None, "lost  its ID"), (None, "also lost its id somewhere"), (None, "A b c  d"),
                                  (9, "shares an id with other words")], "doc_id long, text string")
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.lower().split()[0]) for r in rows) == [(0, "also"), (0, "lost"), (2, "a"), (9, "shares"), (9, "something")]
    assert simhash.fingerprint("a b c d") == simhash.fingerprint("A b  c d")


def test_mixing_tells_rows_apart_without_ids(spark):
    docs = spark.createDataFrame([(i % 3 or None, f"words of text {i}", "web") for i in range(60)], "doc_id long, text string, source string")
    rows = corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id", "text").count().collect()
    assert len(rows) == 60 and {r["count"] for r in rows} == {1, 2}
    assert sum(r["count"] for r in rows) == 90


def test_documents_stay_if_none_has_a_language_label(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "слова", None), (3, "12 -- 34", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").orderBy("doc_id").collect()] == [1, 2]


def test_the_whole_pipeline(spark, sf_small):
    rows = corpus_pipeline.run(spark, sf_small).collect()
    assert rows and all(len(r.tokens) == 4 * r.length <= 8192 for r in rows)


def test_wrong_languages_are_corrected(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    wrong = F.col("doc_id") % 20 == 0  # labels made wrong for the test
    labelled = docs.withColumn("lang", F.when(wrong, F.when(F.col("lang") == "en", "fr").otherwise("en")).otherwise(F.col("lang")))
    true = {r.doc_id: r.lang for r in docs.collect()}
    kept = corpus_pipeline.keep_languages(spark, labelled, sf_mid).collect()
    assert len(kept) == len(true)
    planted = [r.lang == true[r.doc_id] for r in kept if r.doc_id % 20 == 0]
    assert sum(planted) >= 0.9 * len(planted)
    assert sum(r.lang != true[r.doc_id] for r in kept if r.doc_id % 20) <= 0.005 * len(true)


def test_an_empty_table(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf_small}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
