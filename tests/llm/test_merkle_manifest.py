"""The manifest against a plain tree, for groups below, at and above the size of a block."""

import hashlib
from collections import defaultdict

import pytest

from etalens.llm import merkle_manifest
from etalens.llm.merkle_manifest import proof_digest, verify_rows

SCHEMA = "doc_id bigint, source string, text string, leaf int, received string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(leaves):
    """The root and, for each leaf, its siblings as (left, right) level by level."""
    paths, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place // 3 * 3
            paths[k].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        nodes = [_hash(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], paths


def _plain(rows):
    groups = defaultdict(list)
    for doc, source, text, _, received in rows:
        leaf = _hash(*map(_field, (doc, text)))
        groups[source].append((doc is not None, doc or 0, leaf, _hash(*map(_field, (doc, received))), doc))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, _, leaf, _, _ in sorted(groups[s], key=lambda x: x[:3])]) for s in order}
    root, over = _tree([trees[s][0] for s in order])
    found = []
    for s, up in zip(order, over):
        for (_, _, leaf, node, doc), path in zip(sorted(groups[s], key=lambda x: x[:3]), trees[s][1]):
            for left, right in path + up:
                node = _hash(left, node, right)
            proof = _hash(*(x for step in path + up for x in step))
            found.append((doc, leaf, trees[s][0], root, proof, node, node == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("height", [1, 2, 6])
def test_every_proof_matches_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(merkle_manifest, "HEIGHT", height)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**height)
    sizes = {"a": 40, None: 9, "é": 10, "": 1, "zz": 3, "Z": 4, "b": 2, "c": 27, "d": 28, "e": 82, "f": 1}
    rows, doc = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc += 1
            text = None if doc % 11 == 0 else f"é text\nof {doc % 7}"
            rows.append((doc, source, text, 0, text.replace("\n", "") if text and doc % 3 == 0 else text))
    rows += [(None, "a", "x", 0, "x"), (1, "a", "é text\nof 1", 0, "é text\nof 1"), (1, "a", "other", 0, "other")]
    data = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = verify_rows(data, ["doc_id", "text"], {"text": "received"}).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof"), "folded_root", "verified")
    assert sorted(map(tuple, got.collect()), key=str) == _plain(rows)


def test_an_empty_table_has_no_manifest(spark):
    assert merkle_manifest.merkle_manifest(spark.createDataFrame([], SCHEMA), ["doc_id", "text"]).count() == 0
