import random
import time

import pytest
from pyspark.sql import functions as F

from claimlens.llm import jobs, letters as letters_module, toxicity
from claimlens.llm.deobfuscate import ADDED, LOOK_ALIKES, REPEATED, REPLACED, SEPARATED, SEPARATORS, LetterModel, PiecedWords, spaced_words
from claimlens.llm.letters import count_trigrams, symbol, trigrams

CALM = "the garden was quiet and many people walked under old trees while birds sang their songs about rain".split()
RUDE = ["idiot", "moron", "stupid"]


@pytest.fixture(scope="module")
def letters():
    return LetterModel(count_trigrams([" ".join(CALM + RUDE)] * 50))


# Deliberately disguised words, made up for the test.
@pytest.mark.parametrize("token, word", [
    ("1d10t", "idiot"), ("m0r0n!!", "moron"), ("i.d.i.o.t", "idiot"), ("$tup1d", "stupid"), ("idiooooot", "idiot"),
    ("i d i o t", "idiot"), ("iiddiioott", "idiot"), ("mmoorroonn", "moron"), ("Ssttuuppiidd!", "stupid"), ("Garden,", "garden"), ("the###", "the"), ("(people)", "people"), ("2024", ""), ("--", ""), ("Été", "été")])
def test_restored_words(letters, token, word):
    assert (letters.decode(token) if " " in token else letters.restore(token)) == word


def every_path(model, token):
    """The word of the cheapest way through a token's lattice, found by trying all ways."""
    best = (float("inf"), "")

    def walk(i, cost, word):
        nonlocal best
        if i == len(token):
            symbols = [0, 0, *map(symbol, word), 0]
            total = cost - sum(model.logs[a][b][c] for a, b, c in zip(symbols, symbols[1:], symbols[2:]))
            best = min(best, (total, word))
            return
        char = token[i]
        for letter in char if char.isalpha() else LOOK_ALIKES.get(char, ""):
            price = 0.0 if char.isalpha() else REPLACED
            walk(i + 1, cost + price, word + letter)
            if word[-1:] == letter:
                walk(i + 1, cost + REPEATED, word)
        if not char.isalpha():
            walk(i + 1, cost + (ADDED if char in LOOK_ALIKES and char not in SEPARATORS else SEPARATED), word)

    walk(0, 0.0, "")
    return best[1]


def test_decoding_finds_the_cheapest_of_all_paths(letters):
    rng = random.Random(4)
    for _ in range(300):
        token = "".join(rng.choice([c, c, rng.choice("013456!*$|."), c + c]) for c in rng.choice(RUDE + CALM))[:8]
        assert letters.decode(token) == every_path(letters, token), token


def test_one_very_long_word_takes_seconds(spark):
    rng = random.Random(2)
    blob = "".join(rng.choices("abcdefghij", k=300_000))
    rows = made_up_documents(60) + [(1000, blob, 1), (1002, blob[::-1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    began = time.time()
    toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), toxicity.letter_counts(docs))
    assert time.time() - began < 60


def test_spaced_words():
    assert spaced_words("you i d i o t there, a b") == ["i d i o t"]


# Deliberately disguised words, made up for the test.
@pytest.mark.parametrize("text, word", [
    ("you i d i o t!", "idiot"), ("(m o r o n),", "moron"), ("i  d\ti\no\u00a0t", "idiot"), ("m 0 r o n", "moron"), ("i d ! o t", "idiot"),
    ("$ t u p 1 d", "stupid"), ("m o r o n", "moron")])
def test_spaced_words_are_restored(letters, text, word):
    assert [letters.restore(found) for found in spaced_words(text)] == [word]


# Deliberately disguised words, made up for the test.
@pytest.mark.parametrize("text, found", [
    ("you stu pid man", {"stupid"}), ("St  up\tid!", {"stupid"}), ("(stu\u00a0p1d)", {"stup1d"}), ("$tu pid, s tupid", {"$tupid", "stupid"}),
    ("worth less", set()), ("wort hless", {"worthless"}), ("stupid", set()), ("s t u p i d", set()), ("stu pidgin", set()), ("rest up idle", set()),
    ("", set()), ("l0 ser", {"l0ser"}), ("lo ser", set())])
def test_words_in_pieces(text, found):
    assert PiecedWords(["stupid", "worthless", "loser"], {"worth", "less", "lo", "ser"}).find(text) == found


def test_no_words_to_find():
    assert PiecedWords([], []).find("stu pid") == set()


def test_ordinary_doubled_letters_stay():
    model = LetterModel(count_trigrams(["the committee will address coffee success " + " ".join(CALM)] * 50))
    assert [model.restore(w) for w in ("committee", "address", "success")] == ["committee", "address", "success"]


def test_trigrams_cover_the_whole_text():
    def plain(text):
        symbols = [0, *(symbol(c) for c in text), 0]
        kept = [s for i, s in enumerate(symbols) if s or i == 0 or symbols[i - 1]]
        return [(a * 32 + b) * 32 + c for a, b, c in zip(kept, kept[1:], kept[2:]) if a or b or c]

    for text in ["Ab, c!", "  x  ", "", "12 34", "Ünïcode ßtraße 日本語"]:
        assert trigrams(text).tolist() == plain(text)


def test_slices_of_a_text_leave_no_boundary(monkeypatch):
    text = "Some words,  and  others ... here "
    whole = trigrams(text), trigrams(text, letters_module.ALL_LETTERS)
    for size in (1, 2, 5):
        monkeypatch.setattr(letters_module, "_SLICE", size)
        assert (trigrams(text) == whole[0]).all() and (trigrams(text, letters_module.ALL_LETTERS) == whole[1]).all()


def made_up_documents(n, seed=1):
    """Labelled texts made up for the test: those with a rude word are toxic."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words, toxic = rng.choices(CALM, k=rng.randrange(5, 40)), i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["1d10t", "Idiot!", "m0ron", "stupid", "s t u p i d"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_texts_are_told_apart(spark):
    rows = made_up_documents(600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"), toxicity.letter_counts(docs))
    scored = docs.where("doc_id >= 400").withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)


def test_pieced_words_are_evidence_unless_ordinary(spark):
    rows = made_up_documents(300) + [(1000 + i, "a stu dent and a pid controller", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), toxicity.letter_counts(docs))
    # Deliberately disguised words, made up for the test.
    scores = model.score(["the birds sang stup id songs", "the birds sang id iot songs", "the birds sang stu pid songs", "the birds sang songs"])
    assert scores[0] >= 0.5 and scores[1] >= 0.5 and scores[2] < 0.5 and scores[3] < 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "x" * 200_000), (None, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 0), (2, 0), (None, 1), (9, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, toxicity.letter_counts(docs))
    rows = docs.withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.fit(docs.limit(0), labels.limit(0), toxicity.letter_counts(docs.limit(0))).weights == {}


def test_the_job_finds_held_out_toxic_documents(spark, sf_mid):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    rows = jobs.toxicity_scores(spark, sf_mid).collect()
    assert len(rows) == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    known = [r for r in rows if r.doc_id in labels and r.held_out]
    assert sum(r.predicted == labels[r.doc_id] for r in known) >= 0.9 * len(known)
