"""Find benchmark items that leaked into training documents.

The items form a BM25 inverted index.  Every passage of every document is a query against it,
and all items that score above a threshold are retrieved, with block-max WAND to skip the rest:
terms are taken in order of the most they can add, and only postings of terms from the point on
where the threshold can be reached are read; the others are bounded by their best impact within
the candidate's block of items.  A retrieved item counts as leaked if the document holds enough
of its question's word 5-grams and of its answer's words.

All passages of a batch advance through these steps together as arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens.llm.arrow import with_arrow_columns
from etalens.llm.words import hash_runs, hash_words

SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"

#: Items in one block of the index; a term has one bound for each block.
BLOCK_ITEMS = 64
_GRAM = 5


@dataclass
class ItemIndex:
    """Postings by term; terms are numbered by the most they add to any item.

    Impacts are shares of an item's own full score, so a score of 1 means that all its words
    are there.
    """

    item_ids: np.ndarray
    words: list[np.ndarray]
    passage: int
    hashes: np.ndarray
    term_of: np.ndarray
    most: np.ndarray
    first: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_most: np.ndarray


def build_index(item_ids: list[int], texts: list[str], k1: float = 1.2, b: float = 0.75) -> ItemIndex:
    """Index the items that have a word; BM25 weighs their terms."""
    words, bounds = hash_words(pa.array(texts, pa.string()))
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    pairs, times = np.unique(np.stack([words, owner.astype(np.uint64)]), axis=1, return_counts=True)
    hashes, term, held = np.unique(pairs[0], return_inverse=True, return_counts=True)
    item = pairs[1].astype(np.int64)
    rarity = np.log(1 + (len(size) - held + 0.5) / (held + 0.5))
    norm = k1 * (1 - b + b * size / max(size.mean() if len(size) else 1, 1))
    impact = rarity[term] * times * (k1 + 1) / (times + norm[item])
    impact /= np.bincount(item, impact, len(size))[item]
    most = np.zeros(len(hashes))
    np.maximum.at(most, term, impact)
    order = np.argsort(most, kind="stable")
    term_of = np.empty(len(hashes), np.int64)
    term_of[order] = np.arange(len(hashes))
    term = term_of[term]
    place = np.lexsort((item, term))
    blocks = np.zeros((len(hashes), len(size) // BLOCK_ITEMS + 1), np.float32)
    np.maximum.at(blocks, (term, item // BLOCK_ITEMS), impact)
    return ItemIndex(
        np.array(item_ids, np.int64), [words[i:j] for i, j in zip(bounds[:-1], bounds[1:])], int(size.max(initial=1)),
        hashes, term_of, most[order], np.searchsorted(term[place], np.arange(len(hashes) + 1)), item[place], impact[place], blocks,
    )


def retrieve(index: ItemIndex, words: np.ndarray, bounds: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """Text, item and score of all items above the threshold, best passage of each text.

    Passages are twice as long as the longest item and overlap by half, so each item lies whole
    within one.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if not len(index.hashes):
        return nothing
    at = np.searchsorted(index.hashes, words)
    at[at == len(index.hashes)] = 0
    known = np.flatnonzero(index.hashes[at] == words)
    text = np.searchsorted(bounds, known, side="right") - 1
    passages = np.diff(bounds) // index.passage + 2
    offset = np.cumsum(passages) - passages
    slot = offset[text] + (known - bounds[text]) // index.passage + 1
    terms = len(index.hashes)
    key = np.unique(np.concatenate([slot, slot - 1]) * terms + np.tile(index.term_of[at[known]], 2))
    slot, term = key // terms, key % terms
    if not len(key):
        return nothing

    starts = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
    widths = np.diff(np.append(starts, len(slot)))
    sums = np.cumsum(index.most[term])
    within = sums - np.repeat(sums[starts] - index.most[term[starts]], widths)
    reaching = within >= threshold
    count = (index.first[term + 1] - index.first[term]) * reaching
    posting = np.repeat(index.first[term] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    pair, back = np.unique(np.repeat(slot, count) * len(index.item_ids) + index.items[posting], return_inverse=True)
    score = np.bincount(back, index.impacts[posting], len(pair))
    slot_of, item = pair // max(len(index.item_ids), 1), pair % max(len(index.item_ids), 1)

    row = np.searchsorted(slot[starts], slot_of)
    skipped = np.add.reduceat(~reaching, starts)[row]
    loose = np.where(skipped > 0, within[starts[row] + np.maximum(skipped - 1, 0)], 0)
    able = np.flatnonzero(score + loose >= threshold)
    for k in range(0, len(able), 100_000):
        part = able[k : k + 100_000]
        n = skipped[part]
        entry = np.repeat(starts[row[part]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        mine = np.repeat(np.arange(len(part)), n)
        bound = np.bincount(mine, index.block_most[term[entry], (item[part] // BLOCK_ITEMS)[mine]], len(part))
        score[part] = np.where(score[part] + bound >= threshold - 1e-6, score[part], -1)
        alive = np.flatnonzero(score[part][mine] >= 0)
        exact = _impacts(index, term[entry[alive]], item[part][mine[alive]])
        score[part] += np.bincount(mine[alive], exact, len(part))
    found = able[score[able] >= threshold]
    text = np.searchsorted(offset, slot_of[found], side="right") - 1
    best = np.lexsort((-score[found], item[found], text))
    text, item, score = text[best], item[found][best], score[found][best]
    first = np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])])[: len(text)]
    return text[first], item[first], score[first]


def _impacts(index: ItemIndex, term: np.ndarray, item: np.ndarray) -> np.ndarray:
    """What each term adds to each item; 0 where the item lacks it."""
    n = len(index.item_ids)
    keys = np.repeat(np.arange(len(index.hashes)), np.diff(index.first)) * n + index.items
    at = np.minimum(np.searchsorted(keys, term * n + item), len(keys) - 1)
    return np.where(keys[at] == term * n + item, index.impacts[at], 0)


def _overlaps(item: np.ndarray, text: np.ndarray) -> tuple[float, float]:
    """Share of the question's 5-grams and of the answer's words that the text holds.

    The answer is the last fifth of the item, five words at least.  An item whose question has no
    5-gram says too little in parts: the text holds all of it, word after word, or nothing.
    """
    cut = len(item) - max(_GRAM, len(item) // 5)
    if cut < _GRAM:
        whole = float(np.isin(hash_runs(item, len(item)), hash_runs(text, len(item))).all())
        return whole, whole
    return (
        float(np.isin(hash_runs(item[:cut], _GRAM), hash_runs(text, _GRAM)).mean()),
        float(np.isin(item[cut:], text).mean()),
    )


def _held_items(
    index: ItemIndex, texts: pa.Array, threshold: float, question_overlap: float, answer_overlap: float
) -> Iterator[tuple[int, int, float, float, float]]:
    """Row, item id, score and overlaps of every item that one of ``texts`` holds."""
    for k in range(0, len(texts), 1000):
        words, bounds = hash_words(texts.slice(k, 1000))
        for text, item, score in zip(*retrieve(index, words, bounds, threshold)):
            question, answer = _overlaps(index.words[item], words[bounds[text] : bounds[text + 1]])
            if question >= question_overlap and answer >= answer_overlap:
                yield k + int(text), index.item_ids[item], score, question, answer


def _indexes(items: DataFrame, index_items: int) -> Iterator[ItemIndex]:
    """Indexes over all items, at most ``index_items`` in each."""
    items = items.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(F.col("item_id").cast("bigint"), "text").distinct()
    blocks = max(1, math.ceil(items.count() / index_items))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        block = items.filter(part == k).toPandas()
        yield build_index(block["item_id"].tolist(), block["text"].tolist())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.6,
    question_overlap: float = 0.8,
    answer_overlap: float = 0.6,
    index_items: int = 100_000,
) -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) that it holds.

    At most ``index_items`` items are indexed at a time; a larger benchmark is searched in so
    many blocks.  Null or empty texts, in either table, match nothing.  Items of fewer than ten
    words match only where they stand as a whole.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def search(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def leaks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                found = _held_items(shared.value, batch.column(1), threshold, question_overlap, answer_overlap)
                rows = [(ids[row].as_py(), *rest) for row, *rest in found]
                frame = pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
                yield pa.RecordBatch.from_pandas(frame.astype({"doc_id": "Int64", "item_id": "int64", **dict.fromkeys(frame.columns[2:], "float64")}), preserve_index=False)

        return texts.mapInArrow(leaks, SCHEMA)

    return reduce(DataFrame.union, map(search, _indexes(items, index_items)))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.6,
    question_overlap: float = 0.8,
    answer_overlap: float = 0.6,
    index_items: int = 100_000,
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each row is judged by its own text, so null and repeated ids do no harm.
    """
    out = docs
    for index in _indexes(items, index_items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(columns: list[pa.Array], shared: Broadcast = shared) -> list:
            mark = np.ones(len(columns[0]), bool)
            mark[[row for row, *_ in _held_items(shared.value, columns[0], threshold, question_overlap, answer_overlap)]] = False
            return [mark]

        out = with_arrow_columns(out, ["text"], "__clean boolean", clean).filter("__clean").drop("__clean")
    return out
