"""Rank all documents for each query by the words they share, with bit-sliced signatures.

Documents are searched a block at a time.  The signature of a block is a bitmap with one row for
each slot of a Bloom filter and one bit for each document: a document sets the slots of its terms,
and further slots for terms that occur twice or more, or four times or more.  The rows of a term,
combined by AND, tell which documents may hold it; they never miss one.  Summed with the terms'
weights they bound each document's score from above.  A document is scored exactly unless its
bound is below the scores of as many documents as are asked for, so the result is exact.

A term is a run of letters, digits and characters beyond ASCII, with A-Z lower-cased, told by a
64-bit hash.  Texts are read whole, twice: once for the counts behind the weights, once to search.
Null or empty texts are never found, and a null or empty query finds nothing.  Repeated rows,
of documents or of queries, count and are ranked each; a null id comes first among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etalens.llm.counting import summed_vector
from etalens.llm.storage import stored
from etalens.llm.words import hash_spans, mix, row_blocks, text_bytes, word_spans

#: Slots of a signature, and how many of them a term sets.
SLOTS, PROBES = 4096, 2
#: Occurrences from which a term sets further slots.
LEVELS = (1, 2, 4)
#: Bytes of text that share one signature.
BLOCK_BYTES = 1 << 21
#: Distinct terms of the queries that are searched together; a longer query is searched alone.
TERMS_AT_ONCE = 1 << 14
#: Rounding of the bounds, which are computed in single precision.
SLACK = 1.0001

_NO_ID = -(1 << 63)
_KEPT = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _KEPT[_first : _last + 1] = np.arange(_first, _last + 1)


def hash_terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row and end of each block of texts, the hash of each of its terms, and the row (from 0) of each."""
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets, BLOCK_BYTES):
        block, rows = _KEPT[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        starts, ends = word_spans(block, rows)
        yield first, last, hash_spans(block, starts, ends), np.searchsorted(rows, starts, side="right") - 1


def _grouped_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several runs laid end to end."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class Queries:
    """Some queries as runs of distinct terms, each with its number of occurrences there."""

    ids: np.ndarray
    terms: np.ndarray  # all distinct term hashes, sorted
    first: np.ndarray  # where each query's run begins
    used: np.ndarray  # the runs: places in ``terms``
    times: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], hashed: list[np.ndarray]) -> Queries:
        runs = [np.unique(h, return_counts=True) for h in hashed]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in runs)]))
        used = np.searchsorted(terms, np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in runs)]))
        first = np.cumsum([0, *(len(t) for t, _ in runs)])
        return cls(np.array([_NO_ID if k is None else k for k in ids], np.int64), terms, first, used,
                   np.concatenate([np.zeros(0, np.int64), *(n for _, n in runs)]))


def query_parts(items: DataFrame) -> Iterator[Queries]:
    """The queries (``id``, ``text``) in parts of a bounded number of terms."""
    ids: list[int | None] = []
    hashed: list[np.ndarray] = []
    for row in items.toLocalIterator():
        terms = np.concatenate([np.zeros(0, np.uint64), *(h for _, _, h, _ in hash_terms(pa.array([row["text"]], pa.string())))])
        if hashed and sum(map(len, hashed)) + len(terms) > TERMS_AT_ONCE:
            yield Queries.of(ids, hashed)
            ids, hashed = [], []
        ids.append(row["id"])
        hashed.append(terms)
    if hashed:
        yield Queries.of(ids, hashed)


def term_part(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of weight, growing with its occurrences ``tf``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Block:
    """The terms of some documents and their signature."""

    def __init__(self, hashes: np.ndarray, rows: np.ndarray, n_docs: int) -> None:
        self.hashes, self.rows, self.n_docs = hashes, rows, n_docs
        self.lengths = np.bincount(rows, minlength=n_docs)
        # terms that share these bits share their slots and count as one, which only raises a bound
        bits = np.uint64(64 - max(1, n_docs).bit_length())
        keys = (rows.astype(np.uint64) << bits) | (hashes >> (np.uint64(64) - bits))
        distinct, tf = np.unique(keys, return_counts=True)
        docs, short = (distinct >> bits).astype(np.int64), distinct & ((np.uint64(1) << bits) - np.uint64(1))
        self.shift = np.uint64(64) - bits
        self.most = np.zeros(n_docs, np.int64)
        np.maximum.at(self.most, docs, tf)
        slots = np.zeros((SLOTS, n_docs), bool)
        for level, least in enumerate(LEVELS):
            chosen = tf >= least
            for slot in self._slots(short[chosen], level):
                slots[slot, docs[chosen]] = True
        self.slices = np.packbits(slots, axis=1)

    def _slots(self, short: np.ndarray, level: int) -> list[np.ndarray]:
        mixed = mix(short + np.uint64(level << 60))
        return [(mixed >> np.uint64(20 * k)).astype(np.int64) % SLOTS for k in range(PROBES)]

    def bounds(self, queries: Queries, weights: np.ndarray, m: np.ndarray) -> np.ndarray:
        """An upper bound of the score of every document for every query."""
        short = queries.terms >> self.shift
        present = np.stack([np.bitwise_and.reduce([self.slices[s] for s in self._slots(short, level)]) for level in range(len(LEVELS))], axis=1)
        caps = [np.minimum(self.most, least - 1) for least in LEVELS[1:]] + [self.most]
        reached = np.stack([term_part(tf, m) for tf in caps]).astype(np.float32)
        gains = np.diff(reached, axis=0, prepend=np.float32(0))
        out = np.zeros((len(queries.ids), self.n_docs), np.float32)
        for k, (a, b) in enumerate(zip(queries.first[:-1], queries.first[1:])):
            if a == b:
                continue
            bits = np.unpackbits(present[queries.used[a:b]].reshape(b - a, -1), axis=1).reshape(b - a, len(LEVELS), -1)[:, :, : self.n_docs]
            sums = weights[a:b].astype(np.float32) @ bits.reshape(b - a, -1).astype(np.float32)
            out[k] = (sums.reshape(len(LEVELS), -1) * gains).sum(axis=0)
        return out * np.float32(SLACK)

    def scores(self, queries: Queries, weights: np.ndarray, m: np.ndarray, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The exact score of each pair of a query and a document."""
        wanted = np.zeros(self.n_docs, bool)
        wanted[doc] = True
        at = np.flatnonzero(wanted[self.rows])
        place = np.minimum(np.searchsorted(queries.terms, self.hashes[at]), len(queries.terms) - 1)
        known = queries.terms[place] == self.hashes[at]
        size = len(queries.terms)
        keys, counts = np.unique(self.rows[at][known] * size + place[known], return_counts=True)
        terms = np.diff(queries.first)[query]
        entry = np.repeat(queries.first[query], terms) + _grouped_runs(terms)
        pair = np.repeat(np.arange(len(query)), terms)
        wished = doc[pair] * size + queries.used[entry]
        k = np.minimum(np.searchsorted(keys, wished), max(0, len(keys) - 1))
        tf = np.where(keys[k] == wished, counts[k], 0) if len(keys) else np.zeros(len(wished), np.int64)
        out = np.zeros(len(query), np.int64)
        np.add.at(out, pair, weights[entry] * term_part(tf, m[doc[pair]]))
        return out


class Best:
    """The best documents so far for every query."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k, self.least = k, np.ones(n_queries)
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        found = score > 0
        q, d, s = (np.concatenate([old, new[found]]) for old, new in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((d, -s, q))
        q, d, s = q[order], d[order], s[order]
        rank = _grouped_runs(np.bincount(q, minlength=len(self.least)))
        kept = rank < self.k
        last = rank == self.k - 1
        self.least[q[last]] = s[last]
        self.query, self.doc, self.score = q[kept], d[kept], s[kept]


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best documents of ``docs`` (``id``, ``text``) for each of ``queries``."""
    terms = queries.terms

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for first, last, hashes, rows in hash_terms(batch.column(1)):
            total[0] += len(np.unique(rows))
            total[1] += len(hashes)
            if len(terms):
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                held = np.unique(rows[known] * len(terms) + place[known]) % len(terms)
                total[2:] += np.bincount(held, minlength=len(terms))

    counts = summed_vector(docs, 2 + len(terms), count)
    n_docs, n_terms = int(counts[0]), int(counts[1])
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in counts[2:].tolist()], np.int64)
    weights = queries.times * weight[queries.used]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), k)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for first, last, hashes, rows in hash_terms(batch.column(1)):
                if not len(hashes):
                    continue
                block, block_ids = Block(hashes, rows, last - first), ids[first:last]
                m = 25 + np.array([75 * n * n_docs // n_terms for n in block.lengths.tolist()], np.int64)
                bounds = block.bounds(queries, weights, m)
                # the most promising ones first: their scores exclude most others
                top = np.argpartition(-bounds, min(k, bounds.shape[1]) - 1, axis=1)[:, :k]
                leading = np.zeros(bounds.shape, bool)
                np.put_along_axis(leading, top, True, axis=1)
                for chosen in (leading, ~leading):
                    query, doc = np.nonzero(chosen & (bounds >= best.least[:, None]))
                    for a in range(0, len(query), 1 << 16):
                        q, d = query[a : a + (1 << 16)], doc[a : a + (1 << 16)]
                        best.add(q, block_ids[d], block.scores(queries, weights, m, q, d))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.doc, best.score)], ["query", "doc", "score"])

    found = docs.mapInArrow(search, "query bigint, doc bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))).filter(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids.tolist())), "query bigint, item bigint")
    return ranked.join(F.broadcast(names), "query").select(
        F.nullif("item", F.lit(_NO_ID)).alias("item"), "rank", F.nullif("doc", F.lit(_NO_ID)).alias("doc"), "score"
    )


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", column: str = "text"
) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    Documents without any of an item's terms are left out.  Ids are integers.
    """
    def slim(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(f"`{name}`").cast("bigint").alias("id"), F.col(f"`{column}`").cast("string").alias("text"))

    parts = [stored(_search(slim(docs, doc_id), queries, k), "search") for queries in query_parts(slim(items, item_id))]
    if not parts:
        parts = [docs.sparkSession.createDataFrame([], "item bigint, rank int, doc bigint, score bigint")]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")
