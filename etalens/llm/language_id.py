"""Label the language of every word, and so of every text, with a linear-chain random field.

A word's evidence is the sum of learned weights of its byte trigrams, its first and last three
bytes and the word itself (the lexicon).  Learned transition weights tie neighbouring words
together, and forward-backward gives each word's probability of each language.  A text gets the
language with the largest share of its words, so short foreign quotes don't change the result.

The field is fitted on a sample of labelled texts of bounded size.  Runs of words from different
texts are spliced for that, so that switches of language occur in training too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens.llm.arrow import with_arrow_columns
from etalens.llm.storage import hand_back_memory
from etalens.llm.words import hash_spans, row_blocks, text_bytes, word_spans

#: The label of a text without any letter.
UNDETERMINED = "und"

_GRAM_BITS, _WORD_BITS = 16, 17
_RUN = 20

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


@dataclass
class Evidence:
    """The features of the words of some texts, as positions in the weight tables."""

    grams: np.ndarray
    first_gram: np.ndarray
    parts: np.ndarray

    def scores(self, model: LanguageField) -> np.ndarray:
        """One row per language with a score for each word."""
        out = np.empty((len(model.languages), len(self.first_gram)), np.float32)
        for k, row in enumerate(out):
            np.add.reduceat(model.gram_weights[k][self.grams], self.first_gram, out=row)
            for weights, part in zip(model.part_weights[k], self.parts):
                row += weights[part]
        return out


@dataclass
class LanguageField:
    languages: list[str]
    gram_weights: np.ndarray
    part_weights: np.ndarray
    transitions: np.ndarray


def word_evidence(block: np.ndarray, rows: np.ndarray) -> tuple[Evidence, np.ndarray]:
    """Features of all words in a block of texts, and the offset of each text's first word."""
    starts, ends = word_spans(block, rows)
    plain = np.concatenate([[32], _PLAIN[block], [32, 32]]).astype(np.uint32)
    keys = (plain[:-2] << 16) | (plain[1:-1] << 8) | plain[2:]
    grams = ((keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - _GRAM_BITS)).astype(np.int32)
    parts = hash_spans(
        block,
        np.stack([starts, np.maximum(ends - 3, starts), starts]),
        np.stack([np.minimum(starts + 3, ends), ends, ends]),
    )
    return Evidence(grams, starts, (parts >> np.uint64(64 - _WORD_BITS)).astype(np.int32)), np.searchsorted(starts, rows)


def marginals(scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of each language (row) for each word, by forward-backward within each text.

    All texts advance together, longest first, so that those still running stand in front.
    """
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    first, size = bounds[:-1][order], size[order]
    running = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")
    step = np.exp(transitions - transitions.max())
    heat = np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T)
    forward = np.empty_like(heat)
    for t, n in enumerate(running):
        at = first[:n] + t
        now = heat[at] * (state[:n] @ step if t else 1)
        state = now / now.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((len(size), len(step)), np.float32)
    for t in range(len(running) - 1, -1, -1):
        at = first[: running[t]] + t
        ahead = state[: running[t]]
        forward[at] *= ahead
        ahead = (heat[at] * ahead) @ step.T
        state[: running[t]] = ahead / ahead.sum(axis=1, keepdims=True)
    return (forward / np.maximum(forward.sum(axis=1, keepdims=True), 1e-30)).T


def fit_field(texts: list[str], labels: list[str], rounds: int = 25, seed: int = 7) -> LanguageField:
    """Maximum-likelihood weights by gradient ascent over spliced runs of words."""
    languages = sorted(set(labels))
    block, rows = text_bytes(pa.array(texts, pa.string()))
    evidence, bounds = word_evidence(block, rows)
    truth = np.repeat([languages.index(x) for x in labels], np.diff(bounds))
    runs = [np.arange(i, min(i + _RUN, b)) for a, b in zip(bounds[:-1], bounds[1:]) for i in range(a, b, _RUN)]
    np.random.default_rng(seed).shuffle(order := np.arange(len(runs)))
    spliced = np.concatenate([runs[k] for k in order]) if runs else np.zeros(0, np.int64)
    joints = np.append(np.arange(0, len(spliced), 3 * _RUN), len(spliced))

    count = len(languages)
    model = LanguageField(
        languages,
        np.zeros((count, 1 << _GRAM_BITS), np.float32),
        np.zeros((count, 3, 1 << _WORD_BITS), np.float32),
        np.zeros((count, count), np.float32),
    )
    if count < 2 or not len(spliced):
        return model
    inner = np.ones(len(spliced), bool)
    inner[joints[:-1]] = False
    later = np.flatnonzero(inner)
    seen = np.zeros((count, count))
    np.add.at(seen, (truth[spliced[later - 1]], truth[spliced[later]]), 1)
    seen += 1
    model.transitions[:] = np.log(seen / seen.sum(axis=1, keepdims=True))

    widths = np.diff(np.append(evidence.first_gram, len(evidence.grams)))
    owner = np.repeat(np.arange(len(truth)), widths)
    weights = [model.gram_weights, *model.part_weights.transpose(1, 0, 2)]
    squares = [np.full_like(w, 1e-3) for w in weights]
    for _ in range(rounds):
        chance = np.empty((count, len(truth)), np.float32)
        chance[:, spliced] = marginals(evidence.scores(model)[:, spliced], model.transitions, joints)
        for k in range(count):
            error = (truth == k) - chance[k]
            slopes = [np.bincount(evidence.grams[evidence.first_gram[0] :], error[owner], 1 << _GRAM_BITS)]
            slopes += [np.bincount(part, error, 1 << _WORD_BITS) for part in evidence.parts]
            for w, s, slope in zip(weights, squares, slopes):
                slope = slope / 100 - 1e-3 * w[k]
                s[k] += slope * slope
                w[k] += 0.2 * slope / np.sqrt(s[k])
    return model


def train_language_field(docs: DataFrame, per_language: int = 200) -> LanguageField:
    """Fit the field on about ``per_language`` labelled texts of each language.

    The texts are picked by a hash of doc_id, so the choice repeats.  Rows without text or
    language are not used.  Without any labelled text every text is undetermined.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.element_at(
        F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]), F.col("lang")
    ) if counts else F.lit(0.0)
    picked = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_003)) < share * 1_000_003
    sample = labelled.filter(picked).select("doc_id", "text", "lang").collect() if counts else []
    sample.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    model = fit_field([r["text"] for r in sample], [r["lang"] for r in sample])
    del sample
    hand_back_memory()
    return model


def identify_languages(docs: DataFrame, model: LanguageField, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the text's words.

    A text that is null or has no letter gets ``und`` and 0.  ``keep`` names the columns of
    ``docs`` to return, all by default; columns named like the new ones are replaced.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def label(columns: list[pa.Array]) -> list:
        texts, lettered = columns
        data, offsets = text_bytes(texts)
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for a, b in row_blocks(offsets, 1 << 23) if model.languages else ():
            evidence, scores, bounds = [], [], [np.zeros(1, np.int64)]
            for i, j in row_blocks(offsets[a : b + 1]):
                evidence, upto = word_evidence(data[offsets[a + i] : offsets[a + j]], offsets[a + i : a + j + 1] - offsets[a + i])
                scores.append(evidence.scores(model) if upto[-1] else np.zeros((len(model.languages), 0), np.float32))
                bounds.append(bounds[-1][-1] + upto[1:])
            bounds = np.concatenate(bounds)
            chance = marginals(np.concatenate(scores, axis=1), model.transitions, bounds)
            sums = np.concatenate([np.zeros((len(chance), 1)), np.cumsum(chance, axis=1, dtype=np.float64)], axis=1)
            share = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
            best[a:b], score[a:b] = share.argmax(axis=0), share.max(axis=0)
        known = lettered.to_numpy(zero_copy_only=False)
        best[~known], score[~known] = len(names) - 1, 0
        return [names[best], np.clip(score, 0, 1)]

    lettered = docs.withColumn("__lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return with_arrow_columns(lettered, ["text", "__lettered"], "lang_pred string, score double", label, keep or docs.columns)
