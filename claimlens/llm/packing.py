"""Packing tokenised documents into fixed-length training sequences.

Bounded-space online best fit: every task keeps at most ``open_bins`` partly
filled sequences.  Their free space is the position of a bit in one integer, so
the tightest sequence that still takes a piece is the lowest set bit at or above
the piece's length.  When a new sequence is needed and no slot is free, the
fullest open one closes.  Documents are packed where they are read: no shuffle,
and memory depends on ``open_bins`` alone, not on the size of the input.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PACKED_SCHEMA = ("piece int, start long, length long, tokens binary, sequence_id long, offset long")
#: Documents that are encoded before they are placed.
_ROWS_AHEAD = 1_000


class OpenBins:
    """The open sequences of one task, found by free space."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.most = capacity, open_bins
        self.spaces = 0  # bit f is set when some open sequence has f free tokens
        self.by_space: dict[int, list[int]] = {}
        self.count = self.started = 0

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        number = bins.pop()
        if not bins:
            self.spaces ^= 1 << space
        self.count -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.count == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, number = self.capacity, self.started
            self.started += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(number)
            self.spaces |= 1 << left
            self.count += 1
        return number, self.capacity - space


class CachedEncoder(dict):
    """Token ids of a text as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never join text across it, a text's ids
    are those of its space-separated chunks in order.  Chunks repeat, so each is encoded once and kept.
    Beyond ``most`` chunks the later half goes: frequent chunks are met early."""

    def __init__(self, definition: str, most: int = 400_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        cased, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = cased is not None and cased.normalize_str("A") == "a"
        self.splits_marks = split is not None and [piece for piece, _ in split.pre_tokenize_str("a.,")] == ["a", ".,"]

    def __missing__(self, chunk: bytes) -> bytes:
        # Where the tokenizer allows it, a word is known with and without capitals and a full stop or comma.
        word = chunk.rstrip(b".,")
        if self.splits_marks and len(word) < len(chunk) and word.decode().isalpha():
            ids = self[word] + self[chunk[len(word):]]
        elif self.ignores_case and chunk != chunk.lower() and chunk.isalpha():
            ids = self[chunk.lower()]
        else:
            ids = array("I", self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids).tobytes()
        self[chunk] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if len(self) > self.most:
            for chunk in list(islice(self, self.most // 2, None)):
                del self[chunk]
        # Splitting bytes splits at ASCII white space only; the tokenizer sees any other.
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


def pack_documents(docs: DataFrame, make_encoder: Callable[[], Callable[[str], bytes]], text_col: str = "text",
                   keep: tuple[str, ...] = ("doc_id",), capacity: int = 2048, open_bins: int = 4096,
                   end_id: int = 0) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``make_encoder`` is called once per task and returns a function from a text to its
    ids as little-endian unsigned 32-bit integers.  A document longer than ``capacity``
    is cut into pieces of exactly ``capacity`` tokens and a rest; no other is cut.
    Returns one row per piece: the ``keep`` columns, ``piece`` (from 0), ``start`` (tokens of
    its document before it), ``length``, ``tokens``, ``sequence_id`` and ``offset``.  Sequence ids
    are unique but have gaps.  A null or empty text packs as ``end_id`` alone; repeated rows are packed
    as often as they come; an empty table gives no rows; other columns are ignored.

    A task that is run again reads the same rows in the same order and packs them the same
    way.  Behind a shuffle that order may change, so write such an input first."""
    source = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    fields = source.schema.fields[:-1]
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = make_encoder(), OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AHEAD):
                part = batch.slice(at, _ROWS_AHEAD)
                out = []
                for row, text in enumerate(part.column(part.num_columns - 1)):
                    tokens = encode(text.as_py()) + end
                    for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                        cut = tokens[start:start + 4 * capacity]
                        out.append((row, piece, start // 4, len(cut) // 4, cut))
                # Of the documents at hand the longest go first: short ones then fill what is left.
                out.sort(key=lambda made: -made[3])
                out = [(*made, first + number, offset) for made in out for number, offset in [bins.place(made[3])]]
                rows, *made = zip(*out)
                taken = part.select(range(part.num_columns - 1)).take(pa.array(rows, pa.int32()))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                made = [pa.array(values, kind) for values, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([*taken.columns, *made], [f.name for f in fields] + [
                    "piece", "start", "length", "tokens", "sequence_id", "offset"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return source.mapInArrow(pack, f"{kept}, {PACKED_SCHEMA}")
