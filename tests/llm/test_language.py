import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from claimlens.llm import jobs
from claimlens.llm.language import identify, language_prototypes, letter_vector, text_vectors


def test_a_text_bundles_its_trigrams():
    text = "Ein Я kurzer Satz."
    letters = [0, *(ord(c.lower()) if c.isalpha() else 0 for c in text)]
    expected = sum(np.roll(letter_vector(a), 2) * np.roll(letter_vector(b), 1) * letter_vector(c).astype(int)
                   for a, b, c in zip(letters, letters[1:], letters[2:]))
    assert np.array_equal(text_vectors(pa.array([text, None]))[0], expected)
    assert set(np.unique(letter_vector(ord("я")))) == {-1, 1} and not text_vectors(pa.array(["1, 2"])).any()


def test_languages_of_one_script_are_told_apart(spark):
    texts = {"ru": ["мама мыла раму и пела песню", "в доме была тишина, и все спали", "он пошёл в лес за грибами"],
             "uk": ["їжак їв яблуко і співав пісню", "у хаті була тиша, і всі спали", "він пішов у ліс по гриби"]}
    docs = spark.createDataFrame([(t, lang) for lang, own in texts.items() for t in own], "text string, lang string")
    tests = spark.createDataFrame([("они спали в доме и пели",), ("вони спали у хаті і їли",)], "text string")
    prototypes = language_prototypes(docs)
    found = tests.select(identify(F.col("text"), prototypes).alias("f")).collect()
    assert [r.f.lang for r in found] == ["ru", "uk"]
    # The nearest prototype by plain cosines.
    vectors = text_vectors(pa.array([r.text for r in tests.collect()]))
    for r, v in zip(found, vectors):
        cosines = {lang: v @ p / np.linalg.norm(v) for lang, p in prototypes.items()}
        assert r.f.lang == max(cosines, key=cosines.get)
        assert np.isclose(r.f.score, max(cosines.values())) and np.isclose(r.f.lead, abs(cosines["ru"] - cosines["uk"]), atol=1e-6)


def test_held_out_texts_are_recognised(spark, sf_mid):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    rows = jobs.languages(spark, sf_mid).collect()
    assert len(rows) == len(langs)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.97 * len(held)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "en"), ("", "en"), ("123 !", "en"), ("the house", "en"), ("das Haus", "de"), ("das Haus", "de"), ("x" * 200_000, None)],
        "text string, lang string")
    found = docs.select("text", identify(F.col("text"), language_prototypes(docs)).alias("f")).collect()
    assert [r.f.lang for r in found[:6]] == ["und", "und", "und", "en", "de", "de"]
    assert found[6].f.lang in ("en", "de") and all(0 <= r.f.score <= 1 for r in found)
    nothing = docs.select(identify(F.col("text"), language_prototypes(docs.limit(0))).alias("f")).collect()
    assert {r.f.lang for r in nothing} == {"und"}
