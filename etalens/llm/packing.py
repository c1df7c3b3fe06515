"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized once into pieces of at most ``capacity`` tokens, which are stored.  Only
the histogram of their lengths, at most one row per length, goes to the driver, where
:mod:`etalens.llm.cutting_stock` plans which lengths share a sequence.  A piece finds its place
from its number among the pieces of equal length.

A null text counts as empty and still yields its end token.  Every row is packed, also where its
``doc_id`` is null or repeats.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etalens.llm.arrow import slices, with_arrow_columns
from etalens.llm.cutting_stock import Plan, plan_sequences
from etalens.llm.storage import hand_back_memory, stored
from etalens.llm.words import hash_spans, row_blocks, text_bytes, word_spans

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: ``row`` tells the rows of the documents apart.
PIECE_SCHEMA = "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint"

#: Words whose tokens a worker remembers before it starts afresh: some 30 bytes each.
REMEMBERED_WORDS = 500_000
#: Words tokenized in one call, and how many of them share a line there.
WORDS_AT_ONCE, WORDS_A_LINE = 2000, 50

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b",.;:!?()|*#$%&")] = True


class WordTokenizer:
    """Token ids of whole texts from the ids of their distinct words.

    The vocabulary's tokens never span white space, nor an ASCII letter and a punctuation mark
    after it, so a text's ids are those of its parts in order.  Each part is tokenized once and
    remembered by its hash.  Only the marks that the vocabulary adds, such as the one that ends a
    text, are longer; a text that holds one is tokenized as a whole.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int32)
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    @cached_property
    def encoder(self) -> Tokenizer:
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    @cached_property
    def added(self) -> list[bytes]:
        """The marks that the vocabulary adds to its words."""
        return [token.content.encode() for token in self.encoder.get_added_tokens_decoder().values()]

    @cached_property
    def closing(self) -> np.ndarray:
        """Whether a token ends a word, by its id."""
        suffix, vocabulary = getattr(self.encoder.model, "end_of_word_suffix", None), self.encoder.get_vocab()
        closing = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        closing[[k for token, k in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        return closing

    def rest(self) -> None:
        """Let go of the vocabulary, which is larger than the words remembered."""
        self.__dict__.pop("encoder", None)
        self.__dict__.pop("closing", None)

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each part has."""
        encoded = [x.ids for x in self.encoder.encode_batch_fast(parts, add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int32, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(size.sum())), size

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode`` for parts of letters only; many in one line take less time than each alone."""
        ids, _ = self._encode([" ".join(words[k : k + WORDS_A_LINE]) for k in range(0, len(words), WORDS_A_LINE)])
        last = np.flatnonzero(self.closing[ids])
        # a letter that the vocabulary takes for two would end a word too early
        return (ids, np.diff(last, prepend=-1).astype(np.int32)) if len(last) == len(words) else self._encode(words)

    def _encode_marked(self, text: bytes, rows: np.ndarray) -> dict[int, np.ndarray]:
        """The ids of those rows that hold an added mark."""
        found: dict[int, np.ndarray] = {}
        for mark in self.added:
            at = text.find(mark)
            while at >= 0:
                k = int(np.searchsorted(rows, at, side="right")) - 1
                if k not in found:
                    found[k], _ = self._encode([text[rows[k] : rows[k + 1]].decode("utf-8", "replace")])
                at = text.find(mark, rows[k + 1])
        return found

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Remember the ids of new parts, whose hashes ascend."""
        plain = np.fromiter(map(str.isalpha, parts), bool, len(parts))
        found, size, order = [self.ids], [], []
        for encode, which in ((self._encode_words, np.flatnonzero(plain)), (self._encode, np.flatnonzero(~plain))):
            for k in range(0, len(which), WORDS_AT_ONCE):
                ids, sizes = encode([parts[i] for i in which[k : k + WORDS_AT_ONCE].tolist()])
                found.append(ids)
                size.append(sizes)
            order.append(which)
        sizes, back = np.concatenate(size), np.argsort(np.concatenate(order))
        first = (len(self.ids) + np.cumsum(sizes) - sizes).astype(np.int32)
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.first = np.insert(self.first, place, first[back])
        self.size = np.insert(self.size, place, sizes[back])
        self.ids = np.concatenate(found)

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each row."""
        data, offsets = text_bytes(column)
        for a, b in row_blocks(offsets):
            block, rows = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            text = block.tobytes()
            marked = self._encode_marked(text, rows)
            cuts = np.zeros(len(block), dtype=bool)
            cuts[1:] = _ASCII_LETTER[block[:-1]] & _MARK[block[1:]]
            starts, ends = word_spans(block, rows, cuts)
            distinct, at, back = np.unique(hash_spans(block, starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED_WORDS or len(self.ids) > 8 * REMEMBERED_WORDS:
                self.forget()
            place = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), dtype=bool)
            inside = place < len(self.known)
            new[inside] = self.known[place[inside]] != distinct[inside]
            if new.any():
                spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist())
                self._learn(distinct[new], [text[i:j].decode("utf-8", "replace") for i, j in spans])
                place = np.searchsorted(self.known, distinct)
            first, size = self.first[place][back], self.size[place][back]
            upto = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
            ids = self.ids[np.repeat(first - upto[:-1], size) + np.arange(upto[-1])]
            bounds = upto[np.searchsorted(starts, rows)]
            yield from (marked.get(k, ids[i:j]) for k, (i, j) in enumerate(zip(bounds[:-1], bounds[1:])))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that its words stay known from task to task."""
    return WordTokenizer(path)


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Token ids of every document with ``end_id`` after it, cut into pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids.  The tokenizer's file must lie at the same
    path on every machine; by default it is taken from the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
         ("ids", pa.binary()), ("ids_crc32", pa.int64())]
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a task has one core; more threads would only hold more memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(path)
        for batch in (part for whole in batches for part in slices(whole)):
            rows: list[tuple] = []
            for row, doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), tokenizer(batch.column(2))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity].tobytes()
                    rows.append((row, doc_id, piece, start, len(part) // 4, part, zlib.crc32(part)))
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
        tokenizer.rest()
        hand_back_memory()

    row = F.monotonically_increasing_id().alias("row")
    return docs.select(row, F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def _places(plan: Plan) -> pd.DataFrame:
    """One row per configuration and length: which pieces of that length it takes, and where."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for items, copies in plan:
        offset, k = 0, 0
        while k < len(items):
            length, times = items[k], 1
            while k + times < len(items) and items[k + times] == length:
                times += 1
            rows.append((length, taken.get(length, 0), sequence, times, offset))
            taken[length] = taken.get(length, 0) + copies * times
            offset, k = offset + length * times, k + times
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "times", "offset"]).sort_values(
        ["length", "first"], ignore_index=True
    )


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, without their ids.

    Pieces of one length are numbered in as many groups as the session has shuffle partitions,
    so that a length shared by many documents is not numbered by one task.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(histogram, capacity))
    shift = max(histogram.values(), default=0).bit_length() + 1
    keys = (places["length"].to_numpy(np.int64) << shift) + places["first"].to_numpy(np.int64)
    table = {c: places[c].to_numpy(np.int64) for c in places.columns}

    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slim = pieces.drop("ids").withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = slim.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped")
    )
    numbered = slim.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece")))
    ranked = numbered.join(skipped, ["length", "part"]).withColumn("rank", F.col("rank") - 1 + F.col("skipped"))

    def place(columns: list[pa.Array]) -> list:
        length, rank = (c.to_numpy() for c in columns)
        k = np.searchsorted(keys, (length << shift) + rank, side="right") - 1
        copy, slot = np.divmod(rank - table["first"][k], table["times"][k])
        return [table["sequence"][k] + copy, table["offset"][k] + slot * length]

    kept = ["row", "doc_id", "piece", "start", "length", "ids_crc32"]
    return with_arrow_columns(ranked, ["length", "rank"], "sequence_id bigint, offset bigint", place, kept)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    return place_pieces(stored(tokenized_pieces(docs, tokenizer_path, capacity), "token-pieces"), capacity).drop("row")


def packed_tokens(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096) -> DataFrame:
    """As :func:`pack_documents`, with the token ids of each piece."""
    pieces = stored(tokenized_pieces(docs, tokenizer_path, capacity), "token-pieces")
    return place_pieces(pieces, capacity).join(pieces.select("row", "piece", "ids"), ["row", "piece"]).drop("row")
