"""Remove long byte strings that also stand elsewhere in the corpus.

Every string of the minimum length has one anchor: its k-gram with the smallest hash.  Equal strings
have equal anchors, so only spans around anchors that occur more than once can repeat.  Those spans
are brought together by anchor, and a run-length index of each group gives the longest match at
every position.  The spans of a very frequent anchor are dealt out as several groups; their strings
are then compared between the groups by hash, each string once a group.  Texts that are equal as a
whole are repeated throughout; one of them stands for all in the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens.llm.arrow import with_arrow_columns
from etalens.llm.packets import packet_schema, packets, unpacked
from etalens.llm.run_length_index import longest_matches
from etalens.llm.storage import stored
from etalens.llm.words import SpanHasher, mix, row_blocks, text_bytes

GRAM = 32
#: Bytes of spans that are indexed at once; an anchor with more has several groups.
INDEX_BYTES = 1 << 20

_LOW = (1 << 24) - 1


def anchored_spans(block: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Row, first byte, end, number of anchors and anchor hash of the spans whose strings share an anchor.

    Where a text repeats itself, neighbouring spans have equal anchors and are one span.
    """
    count, width = len(block) - least + 1, least - GRAM + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    at = np.arange(len(block) - GRAM + 1)
    grams = SpanHasher(block)(at, at + GRAM)
    # of equal k-grams in a string the last is the anchor
    key = (grams & ~np.uint64(_LOW)) | (_LOW - (at & _LOW)).astype(np.uint64)
    tiles = np.concatenate([key, np.full(-len(key) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    least_key = np.minimum(ahead, np.minimum.accumulate(tiles, axis=1).ravel()[width - 1 : width - 1 + count])
    start = np.arange(count)
    anchor = start + ((_LOW - (least_key & np.uint64(_LOW)).astype(np.int64) - start) & _LOW)
    row = np.searchsorted(rows, start, side="right") - 1
    inside = start + least <= rows[row + 1]
    start, anchor, row = start[inside], anchor[inside], row[inside]
    if not len(start):
        return row, start, start, start, grams[:0]
    moved = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    gram = grams[anchor]
    new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])]))
    last = np.append(new[1:], len(start)) - 1
    begin = rows[row[new]]
    return row[new], start[new] - begin, start[last] + least - begin, np.add.reduceat(moved.astype(np.int64), new), gram[new]


def _shared_spans(docs: DataFrame, least: int) -> DataFrame:
    """The spans of each text whose anchor occurs elsewhere too; of equal texts only the first has any.

    Spans to be searched together have equal ``anchors``, which are odd where an anchor has several groups.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy()
            found = []
            for a, b in row_blocks(offsets):
                row, *span = anchored_spans(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], least)
                found.append((row + a, *span))
            if not found:
                continue
            row, start, end, times, anchor = (np.concatenate(x) for x in zip(*found))
            prints = np.zeros(len(ids), np.uint64)
            for k in np.unique(row):
                prints[k] = int.from_bytes(hashlib.blake2b(data[offsets[k] : offsets[k + 1]], digest_size=8).digest(), "little")
            part = ((anchor >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)
            yield from packets(part, anchor, prints[row], ids[row], start, end, times)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, text, doc, start, end, within = unpacked(batches, np.uint64, np.uint64, *[np.int64] * 4)
        order = np.lexsort((doc, start, text, anchor))
        anchor, text, doc, start, end, within = (x[order] for x in (anchor, text, doc, start, end, within))
        first = np.ones(len(doc), bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1])
        anchor, doc, start, end, within = (x[first] for x in (anchor, doc, start, end, within))
        _, one, back, times = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
        shared = (times[back] > 1) | (within > 1)
        upto = np.cumsum(np.append(0, end - start))
        before, size = upto[:-1] - upto[one][back], (upto[one + times] - upto[one])[back]
        several = mix(anchor + (before // INDEX_BYTES).astype(np.uint64)) | np.uint64(1)
        anchor = np.where(size > INDEX_BYTES, several, anchor & ~np.uint64(1))
        part = (doc[shared].view(np.uint64) % np.uint64(parts)).astype(np.int32)
        yield from packets(part, doc[shared], anchor[shared], start[shared], end[shared])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, *span = unpacked(batches, np.int64, np.uint64, np.int64, np.int64)
        if len(doc):
            order = np.argsort(doc, kind="stable")
            ids, first = np.unique(doc[order], return_index=True)
            cells = [[x.tobytes() for x in np.split(c[order], first[1:])] for c in span]
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(c, pa.binary()) for c in cells)], ["doc_id", "anchors", "starts", "ends"])

    dealt = docs.mapInArrow(deal, packet_schema(6)).repartition(parts, "part").mapInArrow(compare, packet_schema(4))
    return dealt.repartition(parts, "part").mapInArrow(gather, "doc_id bigint, anchors binary, starts binary, ends binary")


def _repeats(texts: DataFrame, least: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of strings that repeat, from texts with their shared spans."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, *cells in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                anchors, starts, ends = (np.frombuffer(x, np.int64).tolist() for x in cells)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array([doc] * len(starts)), pa.array(starts), pa.array([data[i:j] for i, j in zip(starts, ends)])],
                    ["anchor", "doc_id", "start", "span"],
                )

    def match(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).combine_chunks()
        anchor, doc, start = (table.column(k).to_numpy() for k in range(3))
        data, offsets = text_bytes(table.column(3).chunk(0))
        # equal spans of an anchor are indexed once, and repeat as a whole
        hashes = SpanHasher(data)
        prints = hashes(offsets[:-1], offsets[1:]) + anchor.view(np.uint64)
        _, one, back, times = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
        one = np.sort(one)
        sizes = np.diff(offsets)
        group = np.cumsum(np.concatenate([[0], anchor[one][1:] != anchor[one][:-1]]))
        index = np.repeat(offsets[one] - (np.cumsum(sizes[one]) - sizes[one]), sizes[one]) + np.arange(sizes[one].sum())
        found = np.zeros(len(data), np.int64)
        found[index] = longest_matches(data[index], sizes[one], group, least)
        found[offsets[:-1]] = np.where(times[back] > 1, sizes, found[offsets[:-1]])
        at = np.flatnonzero(found)
        row = np.searchsorted(offsets, at, side="right") - 1
        begin = at - offsets[row] + start[row]
        end = begin + found[at]
        # one interval for each run of starts
        new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)])[: len(at)])
        tops = np.maximum.reduceat(end, new) if len(new) else end
        part = np.full(len(new), anchor[0] % parts, np.int32)
        yield from packets(part, doc[row[new]], begin[new], tops - begin[new], np.zeros(len(new), np.uint64))
        # strings that other groups of their anchor may hold; one that is repeated here needs no answer
        at = np.flatnonzero(np.repeat(anchor & 1, sizes) & (np.arange(len(data)) + least <= np.repeat(offsets[1:], sizes)))
        row = np.searchsorted(offsets, at, side="right") - 1
        string = hashes(at, at + least) | np.uint64(1)
        _, one, times = np.unique(string + anchor.view(np.uint64)[row], return_index=True, return_counts=True)
        order = np.argsort(one)
        one, size = one[order], np.where(times[order] > 1, 0, least)
        at, row, string = at[one], row[one], string[one]
        part = ((string >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)
        yield from packets(part, doc[row], at - offsets[row] + start[row], size, string)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        waiting, before = 0, None
        for batch in batches:
            if not len(batch):
                continue
            anchor, size = batch.column(0).to_numpy(), text_bytes(batch.column(3))[1]
            edges = np.flatnonzero(np.concatenate([[bool(held) and before != anchor[0]], anchor[1:] != anchor[:-1]]))
            cut = 0
            for edge in edges:
                if waiting + size[edge] - size[cut] >= INDEX_BYTES:
                    yield from match([*held, batch.slice(cut, edge - cut)])
                    held, waiting, cut = [], 0, edge
            held.append(batch.slice(cut))
            waiting, before = waiting + size[-1] - size[cut], anchor[-1]
        if held:
            yield from match(held)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, start, size, string = unpacked(batches, *[np.int64] * 3, np.uint64)
        _, back, times = np.unique(string, return_inverse=True, return_counts=True)
        found = (size > 0) & ((string == 0) | (times[back] > 1))
        doc, start, size = doc[found], start[found], size[found]
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(start + size)], ["doc_id", "start", "end"])

    rows = texts.mapInArrow(spans, "anchor bigint, doc_id bigint, start bigint, span binary")
    found = rows.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(search, packet_schema(4))
    return found.repartition(parts, "part").mapInArrow(compare, "doc_id bigint, start bigint, end bigint")


def remove_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """What is left of each text without the bytes of strings that start twice or more in the corpus.

    Returns ``doc_id``, ``n_bytes`` (of the whole text), ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` (of the bytes left) and ``text``, which is what is left; a character that lost some
    of its bytes is missing there.  Strings have ``least`` bytes and lie within one text.  A null text is empty.  ``doc_id`` has to
    be unique and not null.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sizes = stored(docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("print")), "text-prints")
    copies = sizes.groupBy("print").agg(F.count(F.lit(1)).alias("copies"))
    texts = stored(docs.join(_shared_spans(docs, least), "doc_id").select("doc_id", "text", "anchors", "starts", "ends"), "shared-spans")
    found = _repeats(texts, least).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))

    def cut(columns: list[pa.Array]) -> list:
        removed, spans, prints, left = [], [], [], []
        for text, repeats in zip(*(c.to_pylist() for c in columns)):
            data, upto, n, runs, kept = text.encode(), 0, 0, 0, []
            last = -1
            for start, end in sorted((x["start"], x["end"]) for x in repeats):
                kept.append(data[upto:start])
                runs += start > last
                n += max(0, end - max(start, upto))
                upto = last = max(upto, end)
            rest = b"".join([*kept, data[upto:]])
            removed.append(n)
            spans.append(runs)
            prints.append(hashlib.sha256(rest).hexdigest())
            left.append(rest.decode("utf-8", "ignore"))
        return [removed, spans, prints, left]

    made = "n_removed bigint, n_spans bigint, kept_sha256 string, left string"
    partly = with_arrow_columns(texts.select("doc_id", "text").join(found, "doc_id"), ["text", "repeats"], made, cut, ["doc_id"])
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= least)
    return sizes.join(copies, "print").join(partly, "doc_id", "left").join(docs, "doc_id").select(
        "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "print")).alias("kept_sha256"),
        F.when(whole, F.lit("")).otherwise(F.coalesce("left", "text")).alias("text"),
    )
