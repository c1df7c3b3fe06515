"""Exact similarity join of documents on their word n-grams, as connected groups.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold.

1. Documents with equal sets become one, whatever their number.
2. A document can only have a partner if nearly all its n-grams occur elsewhere.  A quarter of
   all n-grams, picked by hash, is counted exactly; documents with too many that are unique
   leave here.  Most do, and the rest can only link with each other.
3. The rest order their n-grams rare first and keep the prefix that any partner must meet.
   Documents that share a prefix n-gram and fit in length form candidate groups, held together
   by one edge per document and n-gram rather than by pairs.
4. Each group is verified in memory.  From a document the search goes on to all it links with,
   so documents already connected are not compared again.  Positions and lengths rule out
   most comparisons.  A group too large for one task is dealt out in pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens.llm.arrow import slices, with_arrow_columns
from etalens.llm.components import connected_components
from etalens.llm.counting import summed_vector
from etalens.llm.packets import packet_schema, packets, unpacked
from etalens.llm.storage import hand_back_memory, stored
from etalens.llm.words import hash_runs, hash_words

#: Buckets for the frequencies that order n-grams.
FREQUENCY_BITS = 22
#: Bytes of n-gram sets that are compared in one block.
BLOCK_BYTES = 1 << 23
#: Tasks that a single candidate group is dealt over before its number of blocks is known.
SALTS = 64

_NOBODY = np.iinfo(np.int64).min


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one none."""
    words, first = hash_words(texts)
    runs = hash_runs(words, n)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        short = 0 < b - a < n
        out.append(np.unique(runs[a : b - n + 1] if b - a >= n else hash_runs(words[a:b], int(b - a)) if short else runs[:0]))
    return out


def _must_share(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest n-grams that a set has in common with any partner."""
    return -(-percent * size // 100)


def _sampled(shingles: np.ndarray) -> np.ndarray:
    return shingles[shingles < np.uint64(1 << 62)]


def _shared_shingles(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id`` and how many of its sampled n-grams other rows have too, where there are any.

    N-grams travel in bulk: each task deals its own out by hash, and each part answers with the
    owners of those that came more than once.  One that several rows of a batch have is sent once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(_NOBODY).to_numpy()
            sets = [_sampled(s) for part in slices(batch) for s in shingle_sets(part.column(1), n)]
            owner = np.repeat(ids, [len(s) for s in sets])
            shingles, at, back, times = np.unique(
                np.concatenate([np.zeros(0, np.uint64), *sets]), return_index=True, return_inverse=True, return_counts=True
            )
            here = owner[times[back] > 1]
            keys = np.concatenate([shingles, np.zeros(len(here), np.uint64)])
            owners = np.concatenate([np.where(times == 1, owner[at], _NOBODY), here])
            part = np.concatenate([(shingles >> np.uint64(20)) % np.uint64(parts), here.view(np.uint64) % np.uint64(parts)])
            yield from packets(part.astype(np.int32), keys, owners)
        hand_back_memory()

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, owner = unpacked(batches, np.uint64, np.int64)
        _, back, times = np.unique(key, return_inverse=True, return_counts=True)
        ids, count = np.unique(owner[((times[back] > 1) | (key == 0)) & (owner != _NOBODY)], return_counts=True)
        yield from packets((ids.view(np.uint64) % np.uint64(parts)).astype(np.int32), ids, count)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts = unpacked(batches, np.int64, np.int64)
        found, back = np.unique(ids, return_inverse=True)
        total = np.bincount(back, counts, len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total)], ["doc_id", "n_shared"])

    packed = packet_schema(2)
    dealt = docs.mapInArrow(deal, packed).repartition(parts, "part").mapInArrow(answer, packed)
    return dealt.repartition(parts, "part").mapInArrow(add, "doc_id bigint, n_shared bigint")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """One row per set and n-gram of its rare-first prefix.

    ``reach`` is the largest set that can be similar if this is the first n-gram in common: only
    what stands from its position on can be shared (the positional filter).
    """
    shift = np.uint64(64 - FREQUENCY_BITS)

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for x in batch.column(0).to_pylist():
            np.add.at(total, (np.frombuffer(x, np.uint64) >> shift).astype(np.int64), 1)

    frequency = summed_vector(sets.select("shingles"), 1 << FREQUENCY_BITS, add, np.uint32)
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, sizes, reaches = [], [], []
            for x in batch.column(1).to_pylist():
                s = np.frombuffer(x, np.uint64)
                rare_first = np.argsort(shared.value[(s >> shift).astype(np.int64)], kind="stable")
                prefixes.append(s[rare_first[: len(s) - _must_share(len(s), percent) + 1]].view(np.int64))
                sizes.append(len(s))
                reaches.append((len(s) - np.arange(len(prefixes[-1]))) * 100 // percent)
            count = [len(p) for p in prefixes]
            columns = [np.concatenate(x) for x in (prefixes, reaches)]
            columns = [columns[0], np.repeat(sizes, count), columns[1], np.repeat(batch.column(0).to_numpy(), count)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["shingle", "size", "reach", "node"]
    return sets.select("node", "shingles").mapInArrow(cut, ", ".join(f"{x} bigint" for x in names))


def _candidate_edges(prefixes: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets which share a prefix n-gram and can be similar.

    The rows are ranged by n-gram and size, so a very common n-gram spreads over many tasks.
    Within an n-gram, a run of sizes ends where no set before it reaches the next size.  Each
    task also reports its first and last row, which tie together a run that spans tasks.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("end_of", pa.int64())])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            if carried is None:
                yield pa.RecordBatch.from_arrays([pa.array([int(x)], pa.int64()) for x in (rows[3, 0], rows[3, 0], rows[0, 0])], schema=schema)
            else:
                rows = np.concatenate([carried, rows], axis=1)
            shingle, size, reach, node = rows
            group = np.cumsum(np.concatenate([[0], shingle[1:] != shingle[:-1]])) << 40
            furthest = np.maximum.accumulate(group + reach)
            apart = np.concatenate([[True], furthest[:-1] < group[1:] + size[1:]])
            head = node[np.maximum.accumulate(np.where(apart, np.arange(len(node)), 0))]
            keep = head != node
            yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(head[keep]), pa.nulls(int(keep.sum()), pa.int64())], schema=schema)
            carried = np.array([[shingle[-1]], [size[-1]], [furthest[-1] - group[-1]], [head[-1]]])
            last = node[-1]
        if carried is not None:
            yield pa.RecordBatch.from_arrays([pa.array([int(x)], pa.int64()) for x in (last, last, carried[0, 0])], schema=schema)

    parts = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = prefixes.repartitionByRange(parts, "shingle", "size", "node").sortWithinPartitions("shingle", "size", "node")
    found = stored(ranged.mapInArrow(link, "a bigint, b bigint, end_of bigint").distinct(), "candidates")
    ends = found.filter("end_of is not null")
    ties = ends.join(ends.groupBy("end_of").agg(F.min("a").alias("first")), "end_of").select("a", F.col("first").alias("b"))
    return found.filter("end_of is null").select("a", "b").union(ties)


def linked_sets(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to connect all sets of a block that similar sets connect.

    Each set is compared once with those not reached yet.  Before that, its overlap is bounded
    by the counts of n-grams in 16 ranges of the hash (the suffix filter).
    """
    size = np.array([len(s) for s in sets])
    first = np.cumsum(size) - size
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ranges = np.stack([np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=16) for s in sets])
    present = np.zeros(len(values), np.int32)
    waiting = np.ones(len(sets), bool)
    pool, rows, starts = np.arange(len(sets)), flat, first
    froms: list[int] = []
    tos: list[int] = []
    for seed in range(len(sets)):
        queue = [seed] if waiting[seed] else []
        waiting[seed] = False
        while queue and waiting.any():
            k = queue.pop()
            if 2 * waiting.sum() < len(pool):
                pool = np.flatnonzero(waiting)
                rows = np.concatenate([flat[first[r] : first[r] + size[r]] for r in pool])
                starts = np.cumsum(size[pool]) - size[pool]
            bound = np.minimum(ranges[pool], ranges[k]).sum(axis=1)
            if not (waiting[pool] & (100 * bound >= percent * (size[pool] + size[k] - bound))).any():
                continue
            own = flat[first[k] : first[k] + size[k]]
            present[own] = 1
            common = np.add.reduceat(present[rows], starts)
            present[own] = 0
            near = pool[waiting[pool] & (100 * common >= percent * (size[pool] + size[k] - common))]
            waiting[near] = False
            froms += [k] * len(near)
            tos += near.tolist()
            queue += near.tolist()
    return nodes[np.array(froms, np.int64)], nodes[np.array(tos, np.int64)]


def jaccard_components(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents whose sets have ``percent`` of their union in common are linked, and component_id
    is the smallest doc_id that links lead to.  A text without words links with nothing.  Rows of
    equal doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def describe(columns: list[pa.Array]) -> list:
        sets = shingle_sets(columns[0], n)
        prints = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        return [[len(s) for s in sets], [len(_sampled(s)) for s in sets], prints]

    made = "n_shingles bigint, n_sampled bigint, print binary"
    described = stored(with_arrow_columns(texts, ["text"], made, describe, ["doc_id"]), "set-prints")
    alike = described.filter("n_shingles > 0").groupBy("print", "n_shingles", "n_sampled").agg(F.min("doc_id").alias("node"))
    alike = stored(alike, "distinct-sets")
    spare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    able = alike.join(_shared_shingles(texts, n).withColumnRenamed("doc_id", "node"), "node", "left").filter(
        F.col("n_sampled") - F.coalesce("n_shared", F.lit(0)) <= spare
    )
    chosen = texts.join(able.select(F.col("node").alias("doc_id")).distinct(), "doc_id").withColumnRenamed("doc_id", "node")
    sets = stored(
        with_arrow_columns(chosen, ["text"], "shingles binary", lambda c: [[s.tobytes() for s in shingle_sets(c[0], n)]], ["node"])
        .filter("length(shingles) > 0"),
        "shingle-sets",
    )
    groups = stored(connected_components(_candidate_edges(_prefixes(sets, percent))), "candidate-groups")
    links = _verified_links(sets.join(groups, "node"), percent)
    found = connected_components(links).select("node", "root")
    home = alike.join(found, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return described.join(home, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _verified_links(grouped: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each candidate group ``root``.

    The sets of one group meet its number of blocks by a salted key.  The explicit repartitioning
    keeps Spark from leaving all cells of a group in the task of its root.
    """
    salted = grouped.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)))
    weight = grouped.groupBy("root").agg(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).alias("blocks"))
    weight = weight.filter("blocks > 1")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))
    weight = weight.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    cells = salted.join(weight, ["root", "salt"], "left").fillna(1, ["blocks"]).withColumn("block", block).withColumn("other", F.explode(others))
    cells = cells.select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "shingles")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        a, b = linked_sets(group["node"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["shingles"]], percent)
        return pd.DataFrame({"a": a, "b": b})

    return cells.repartition("root", "i", "j").groupBy("root", "i", "j").applyInPandas(verify, "a bigint, b bigint")
