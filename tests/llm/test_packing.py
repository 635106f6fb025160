import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.jobs import pack_texts
from claimlens.llm.packing import OpenBins


def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def packed_rows(docs):
    return pack_texts(docs).collect()


def test_pieces_restore_every_document(spark):
    texts = ["Hello, world! It's 10 o'clock.", None, "", "    spaced\tout text  ", "Été café <|endoftext|>",
             "word " * 5000, "same", "same", "z" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    rows = packed_rows(docs)
    for i, ids in enumerate(encoded(texts)):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [2048 * r.piece for r in own]
        assert b"".join(bytes(r.tokens) for r in own) == np.array(ids, dtype="<u4").tobytes()
        assert all(r.length == 2048 for r in own[:-1])


def test_sequences_have_no_gaps_and_few_are_needed(spark, sf_mid):
    rows = pack_texts(spark.read.parquet(f"{sf_mid}/documents.parquet")).drop("tokens").collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= 1.005 * sum(r.length for r in rows) / 2048 + 1


def test_tightest_open_sequence_takes_the_piece():
    bins = OpenBins(10, 2)
    assert bins.place(6) == (0, 0)
    assert bins.place(7) == (1, 0)
    assert bins.place(3) == (1, 7)  # fills sequence 1 exactly
    assert bins.place(9) == (2, 0)
    assert bins.place(5) == (3, 0)  # both slots taken: sequence 2, the fullest, closes
    assert bins.place(1) == (0, 6)
    assert bins.place(5) == (3, 5)


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_open_sequences_match_a_plain_search(capacity):
    rng = np.random.default_rng(capacity)
    bins, open_space, started = OpenBins(capacity, 5), {}, 0
    for length in rng.integers(1, capacity + 1, 500).tolist():
        number, offset = bins.place(length)
        fits = [s for s in open_space.values() if s >= length]
        if fits:
            assert open_space[number] == min(fits) == capacity - offset
        else:
            assert (number, offset) == (started, 0)
            started += 1
            if len(open_space) == 5:
                fullest = min(open_space.values())
                closed = next(b for b in bins_closed(open_space, fullest, bins))
                del open_space[closed]
        left = capacity - offset - length
        open_space.pop(number, None)
        if left:
            open_space[number] = left


def bins_closed(open_space, fullest, bins):
    still = {b for group in bins.by_space.values() for b in group}
    return [b for b, space in open_space.items() if space == fullest and b not in still]


def test_empty_table(spark):
    assert packed_rows(spark.createDataFrame([], "doc_id long, text string").select("doc_id", "text", F.lit(1).alias("offset"))) == []
