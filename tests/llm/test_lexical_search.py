"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from etalens.llm import lexical_search
from etalens.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _plain(docs, items, k):
    held = [(doc, Counter(_terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 25 + 75 * counts.total() * n_docs // n_terms if n_terms else 25
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in _terms(text) if counts[t])
            scores += [(-score, doc is not None, doc or 0, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("at_once", [1 << 14, 40])
def test_results_match_scoring_everything(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    pick = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["Été", "été", "naïve", "X1", "x1", "ß"]

    def text(n):
        return "".join(pick.choice(words[: pick.choice((10, 306))]) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    docs = [(k, text(pick.choice((1, 5, 40, 200)))) for k in range(300)]
    docs += [(400, docs[7][1]), (401, docs[7][1]), (7, docs[7][1]), (None, docs[7][1]), (402, None), (403, ""), (404, "?!"), (405, text(30_000))]
    items = [(k, text(12)) for k in range(12)] + [(50, docs[7][1]), (51, None), (52, "--"), (53, "unseen"), (None, "w1 w1 w2"), (3, "Été x1"), (3, "Été x1")]
    found = search_documents(
        spark.createDataFrame([(d, x, 1) for d, x in docs], "doc_id bigint, text string, score int").repartition(3),
        spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == _plain(docs, items, 10)


def test_empty_tables_find_nothing(spark):
    none = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert search_documents(none, some).count() == search_documents(some, none).count() == 0
