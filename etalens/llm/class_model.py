"""Score texts with a class-based bigram model learned from the corpus.

Each word belongs to one class.  A word's probability is that of its class after the class before
it, times the word's share of its class.  Exchange clustering finds the classes: the most frequent
words move one by one to the class that raises the likelihood of the corpus' bigrams most, the
others at first together with those of the same ending.  Then every frequent word moves on its own,
all side by side, to the class that explains its own neighbours best.

Every word of the training texts is counted.  Frequent words are known to every task.  The counts of
all others are looked up in a shuffle by word, where each word's occurrences meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalens.llm.arrow import with_arrow_columns
from etalens.llm.counting import summed_vector
from etalens.llm.packets import packet_schema, packets, unpacked
from etalens.llm.storage import stored
from etalens.llm.words import hash_words, text_bytes

#: A word is frequent, and gets a class of its own choice, from this count on.
FREQUENT = 10
#: Words that are clustered one by one at first, and groups of other words by ending.
OWN_UNITS, ENDING_UNITS = 1024, 1023
UNITS = 1 + OWN_UNITS + ENDING_UNITS
ENDING_BYTES = 3
#: Taken from each word's count and left to words never seen.
DISCOUNT = 0.5
#: Times that all words choose their class anew, as long as the corpus gets likelier.
SWEEPS = 3

_NOBODY = np.iinfo(np.int64).min


@dataclass
class Vocabulary:
    """Frequent words by hash, with their counts and numbers.

    Number 0 is the end of a text.  Frequent words follow by falling count, then all other words by
    ending.
    """

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not frequent) and number of each word."""
        other = 1 + len(self.hashes) + _ending_group(endings)
        if not len(self.hashes):
            return np.zeros(len(words), np.int64), other
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        found = self.hashes[at] == words
        return np.where(found, self.counts[at], 0), np.where(found, self.numbers[at], other)


def _ending_group(endings: np.ndarray) -> np.ndarray:
    return (endings % np.uint64(ENDING_UNITS)).astype(np.int64)


def _with_ends(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The numbers of all texts in a row, each text followed by its end."""
    return np.insert(numbers, bounds[1:], 0)


def frequent_words(docs: DataFrame) -> tuple[Vocabulary, np.ndarray, int]:
    """The frequent words of a corpus with exact counts, the unit of each number, and the corpus' tokens."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (words, endings), _ = hash_words(batch.column(0), ENDING_BYTES)
            found, at, times = np.unique(words, return_index=True, return_counts=True)
            # the row without a word counts the ends of texts
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *found.view(np.int64).tolist()], pa.int64()), pa.array(np.append(0, _ending_group(endings[at]))),
                 pa.array(np.append(len(batch), times).astype(np.int64))], ["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word bigint, ending bigint, n bigint")
    counted = stored(counted.groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    tokens = int(counted.agg(F.sum("n")).first()[0] or 0)
    rows = counted.filter(F.col("word").isNotNull() & (F.col("n") >= FREQUENT)).toArrow()
    word, ending, n = (rows.column(c).to_numpy() for c in ("word", "ending", "n"))
    falling = np.lexsort((word, -n))
    hashes, counts, rank = word[falling].view(np.uint64), n[falling], np.arange(len(n))
    units = np.where(rank < OWN_UNITS, 1 + rank, 1 + OWN_UNITS + ending[falling])
    units = np.concatenate([[0], units, 1 + OWN_UNITS + np.arange(ENDING_UNITS)])
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], counts[order], (1 + rank)[order]), units, tokens


def _numbered(docs: DataFrame, known: Broadcast) -> DataFrame:
    """``line``: the numbers of each text's words and its end."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 2000):
                (words, endings), bounds = hash_words(whole.column(0).slice(k, 2000), ENDING_BYTES)
                line = _with_ends(known.value.look_up(words, endings)[1], bounds).astype(np.int32)
                offsets = (4 * (bounds + np.arange(len(bounds)))).astype(np.int64)
                cells = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(line)])
                yield pa.RecordBatch.from_arrays([cells.cast(pa.binary())], ["line"])

    return stored(docs.select("text").mapInArrow(number, "line binary"), "numbered-words")


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    """All numbers of a batch in a row, after the end of a text before it."""
    return np.concatenate([[0], np.frombuffer(text_bytes(batch.column(0))[0].tobytes(), np.int32)])


def _bigrams(lines: DataFrame, groups: np.ndarray, size: int) -> np.ndarray:
    """How often each group of words follows each other; ``groups`` has the group of every number."""
    shared = lines.sparkSession.sparkContext.broadcast(groups)

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        line = shared.value[_numbers(batch)]
        total += np.bincount(line[:-1] * size + line[1:], minlength=size * size)

    return summed_vector(lines, size * size, add).reshape(size, size).astype(np.float64)


def _log_shares(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each class' probability after each other, and of its size."""
    classes, size = len(table), table.sum(axis=0)
    share = (size + 1) / (size.sum() + classes)
    moves = np.log10((table + classes * share) / (table.sum(axis=1, keepdims=True) + classes))
    return moves, np.log10(np.maximum(size, 1))


def _likelihood(table: np.ndarray) -> float:
    moves, inner = _log_shares(table)
    return float((table * (moves - inner)).sum())


def _best_classes(lines: DataFrame, home: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of every number after each word outside the first units chose by its own neighbours."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classes = len(table)
    shared = lines.sparkSession.sparkContext.broadcast((home, *_log_shares(table)))

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home = shared.value[0]
        for batch in batches:
            line = _numbers(batch)
            # a text's end follows its last word, so each word has both neighbours
            at = np.flatnonzero(line > OWN_UNITS)
            word = line[at].astype(np.int64) * 2 * classes
            seen, times = np.unique(np.concatenate([word + home[line[at - 1]], word + classes + home[line[at + 1]]]), return_counts=True)
            yield from packets((seen // (2 * classes) % parts).astype(np.int32), seen, times.astype(np.int32))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, moves, inner = shared.value
        seen, times = unpacked(batches, np.int64, np.int32)
        word, back = np.unique(seen // (2 * classes), return_inverse=True)
        counts = np.bincount(back * 2 * classes + seen % (2 * classes), times, len(word) * 2 * classes).reshape(-1, 2 * classes)
        before, after = counts[:, :classes], counts[:, classes:]
        score = before @ moves + after @ moves.T - before.sum(axis=1, keepdims=True) * inner
        score[:, 0] = -np.inf
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(score.argmax(axis=1))], ["word", "class"])

    dealt = lines.mapInArrow(neighbours, packet_schema(2)).repartition(parts, "part")
    chosen = dealt.mapInArrow(choose, "word bigint, class bigint").toArrow()
    home = home.copy()
    home[chosen.column("word").to_numpy()] = chosen.column("class").to_numpy()
    return home


def word_classes(lines: DataFrame, units: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of every number, and how often each class follows each other."""
    home = exchange_classes(_bigrams(lines, units, UNITS), classes)[units]
    table = _bigrams(lines, home, classes)
    for _ in range(SWEEPS):
        new = _best_classes(lines, home, table)
        new_table = _bigrams(lines, new, classes)
        if _likelihood(new_table) <= _likelihood(table):
            break
        home, table = new, new_table
    return home, table


def exchange_classes(bigrams: np.ndarray, classes: int = 64, sweeps: int = 6) -> np.ndarray:
    """Assign each unit to a class so that the class bigrams explain the unit bigrams best.

    Unit 0, the end of a text, keeps class 0 to itself.
    """
    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    totals = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    by_size = np.argsort(-totals[1:], kind="stable") + 1
    home = np.zeros(len(bigrams), np.int64)
    home[by_size] = 1 + np.arange(len(by_size)) % (classes - 1)
    member = np.zeros((len(bigrams), classes))
    member[np.arange(len(bigrams)), home] = 1
    follow, lead = bigrams @ member, bigrams.T @ member
    table = member.T @ follow
    for _ in range(sweeps):
        moved = 0
        for u in by_size[totals[by_size] > 0]:
            old, own = home[u], bigrams[u, u]
            after, before = follow[u].copy(), lead[u].copy()
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            outs, ins = table.sum(axis=1), table.sum(axis=0)
            now = weight(table)
            gain = (weight(table + after) - now).sum(axis=1) + (weight(table + before[:, None]) - now).sum(axis=0)
            corner = np.diagonal(table)
            gain += weight(corner + after + before + own) + weight(corner) - weight(corner + after) - weight(corner + before)
            gain -= weight(outs + after.sum() + own) - weight(outs) + weight(ins + before.sum() + own) - weight(ins)
            gain[0] = -np.inf
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            if new != old:
                moved += 1
                home[u] = new
                follow[:, old] -= bigrams[:, u]
                follow[:, new] += bigrams[:, u]
                lead[:, old] -= bigrams[u]
                lead[:, new] += bigrams[u]
        if not moved:
            break
    return home


def score_texts(docs: DataFrame, held_out: str = "held_out", classes: int = 64) -> DataFrame:
    """Score every text by a model of the texts whose ``held_out`` column is false.

    Adds to ``doc_id`` and the held-out column: ``n_tokens`` with the end of the text, ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` of an add-one unigram model and ``score``,
    both log10 probabilities.  A null text is an end alone.  ``doc_id`` has to be unique.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col(held_out).alias("held_out"))
    training = docs.filter(~F.col("held_out"))
    vocabulary, units, tokens = frequent_words(training)
    context = docs.sparkSession.sparkContext
    known = context.broadcast(vocabulary)
    home, table = word_classes(_numbered(training, known), units, classes)
    moves, inner = _log_shares(table)
    model = context.broadcast((home, moves, inner))
    ends = int(table[:, 0].sum())

    def local(columns: list[pa.Array]) -> list:
        """What a task knows by itself: class transitions and the frequent words."""
        home, moves, inner = model.value
        out: list[list[np.ndarray]] = [[], [], [], []]
        for k in range(0, len(columns[0]), 2000):
            (words, endings), bounds = hash_words(columns[0].slice(k, 2000), ENDING_BYTES)
            count, number = known.value.look_up(words, endings)
            line = home[_with_ends(number, bounds)]
            before = np.concatenate([[0], line[:-1]])
            steps = np.concatenate([[0], np.cumsum(moves[before, line] - inner[line])])
            upto = bounds + np.arange(len(bounds))
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (
                count > 0, np.log10(count + 1), np.where(count > 0, np.log10(np.maximum(count - DISCOUNT, DISCOUNT)), 0))]
            seen, base, emitted = (x[bounds[1:]] - x[bounds[:-1]] for x in sums)
            out[0].append(np.diff(bounds) + 1)
            out[1].append(seen + (ends > 0))
            out[2].append(base + np.log10(ends + 1))
            out[3].append(steps[upto[1:]] - steps[upto[:-1]] + emitted + np.log10(max(ends - DISCOUNT, DISCOUNT)))
        return [np.concatenate(x) if x else [] for x in out]

    made = "n_tokens bigint, n_seen bigint, base double, model double"
    mine = with_arrow_columns(docs, ["text"], made, local, ["doc_id", "held_out"])
    rare = stored(_rare_words(docs, known), "rare-words")
    distinct = len(vocabulary.hashes) + (ends > 0) + (rare.filter(F.col("word_owner") == _NOBODY).agg(F.sum("n_seen")).first()[0] or 0)
    rare = rare.select(F.col("word_owner").alias("doc_id"), *[F.col(c).alias(f"rare_{c}") for c in ("n_seen", "base", "model")])
    both = mine.join(rare, "doc_id", "left")

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    return both.select(
        "doc_id", F.col("held_out").alias(held_out), "n_tokens", total("n_seen").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (total("base") - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))).alias("base_score"),
        total("model").alias("score"),
    )


def _rare_words(docs: DataFrame, known: Broadcast) -> DataFrame:
    """What words that are not frequent add to each text.

    ``word_owner`` is the doc_id.  The row of the smallest possible doc_id holds the number of
    distinct training words instead.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 4000):
                batch = whole.slice(k, 4000)
                (words, endings), bounds = hash_words(batch.column(1), ENDING_BYTES)
                rare = known.value.look_up(words, endings)[0] == 0
                text = np.repeat(np.arange(len(batch)), np.diff(bounds))[rare]
                order = np.lexsort((text, words[rare]))
                word, text = words[rare][order], text[order]
                new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])[: len(word)])
                times = np.diff(np.append(new, len(word)))
                held = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)[text[new]]
                ids = batch.column(0).fill_null(_NOBODY + 1).to_numpy()[text[new]]
                part = (word[new] >> np.uint64(20)) % np.uint64(parts)
                yield from packets(part.astype(np.int32), word[new], ids, np.where(held, -times, times).astype(np.int32))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, owner, times = unpacked(batches, np.uint64, np.int64, np.int32)
        distinct, back = np.unique(word, return_inverse=True)
        counts = np.bincount(back, np.maximum(times, 0), len(distinct))
        count, times = counts[back], np.abs(times)
        ids, back = np.unique(owner, return_inverse=True)
        sums = [np.bincount(back, times * x, len(ids)) for x in (
            count > 0, np.log10(count + 1), np.log10(np.maximum(count - DISCOUNT, DISCOUNT)))]
        ids = np.append(ids, _NOBODY)
        sums = [np.append(x, y) for x, y in zip(sums, ((counts > 0).sum(), 0, 0))]
        yield from packets((ids.view(np.uint64) % np.uint64(parts)).astype(np.int32), ids, *sums)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, *sums = unpacked(batches, np.int64, np.float64, np.float64, np.float64)
        ids, back = np.unique(owner, return_inverse=True)
        seen, base, model = (np.bincount(back, x, len(ids)) for x in sums)
        columns = [pa.array(ids), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(model)]
        yield pa.RecordBatch.from_arrays(columns, ["word_owner", "n_seen", "base", "model"])

    dealt = docs.mapInArrow(deal, packet_schema(3)).repartition(parts, "part").mapInArrow(look_up, packet_schema(4))
    return dealt.repartition(parts, "part").mapInArrow(add, "word_owner bigint, n_seen bigint, base double, model double")
