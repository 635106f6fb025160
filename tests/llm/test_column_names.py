"""Given columns keep their values, also where an operator uses columns of the same names on its way."""

from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import jobs, sharding, support, url_filter, whitening

HELPERS = ["_key", "_KEY2", "_found", "_times", "_time", "_size", "_part", "_row_id", "_match", "_x", "_deviation", "_place", "_white", "words",
           "fingerprint", "node", "first", "size", "row"]


def with_helpers(df):
    """Every row with its number in columns named like those that operators use."""
    return df.withColumns({name: F.col("doc_id") * 10 + i for i, name in enumerate(HELPERS)})


def unchanged(rows):
    return all(r[name] == r.doc_id * 10 + i for r in rows for i, name in enumerate(HELPERS))


def documents(spark):
    rows = [(i, f"the cat number {i} sat on this mat with {i * 7} friends", "en", "web") for i in range(12)]
    rows += [(100 + i, f"le chat et {i} amis sont dans la maison avec {i * 3} chiens", "fr", "books") for i in range(12)]
    return with_helpers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))


def test_spare_names(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS _A", "3 AS b")
    assert support.spare_names(df, "a", "b", "c") == ["__a", "_b", "c"]


def test_stages_keep_other_columns(spark):
    docs = documents(spark)
    for stage in (corpus_pipeline.keep_languages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        rows = found.collect()
        assert found.columns == docs.columns and len({r.doc_id for r in rows}) == 24 and unchanged(rows)


def test_operators_keep_other_columns(spark):
    docs = documents(spark)
    rows = sharding.shard_by_bytes(docs, F.length("text"), F.col("text"), F.col("doc_id"), shards=3).collect()
    assert len(rows) == 24 and unchanged(rows)

    pages = docs.withColumn("url", F.concat(F.lit("http://a.org/"), "doc_id"))
    rows = url_filter.judge(pages, jobs.URL_RULES).collect()
    assert len(rows) == 24 and unchanged(rows) and {r.verdict for r in rows} == {"allow"}

    vectors = docs.withColumn("v", F.array(F.rand(1), F.rand(2), F.rand(3)))
    rows = whitening.whiten(vectors, "v", components=2).collect()
    assert len(rows) == 48 and unchanged(rows)
