"""The text operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from etalens.llm import class_model, decontamination, jaccard_join, language_id, packing, pseudonyms, quality_rules, repeated_spans, web_archive
from etalens.llm.jaccard_join import jaccard_components
from etalens.llm.main_text import main_text
from etalens.llm.repeated_spans import remove_repeats
from etalens.llm.words import hash_words

SCHEMA = "doc_id bigint, text string, lang string, source string, extra int"
WORDS = {"aa": "the house and garden of this old town near that river with green trees".split(),
         "bb": "le jardin est dans une petite ville avec des arbres pour les enfants".split()}


def _text(lang, seed, n=60):
    return " ".join(WORDS[lang][(seed * 7 + k * k + k // 3 * seed) % len(WORDS[lang])] for k in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made up for the tests: ordinary texts, copies, near copies and odd values."""
    out = [(k, _text("aa" if k % 2 else "bb", k), "aa" if k % 2 else "bb", "s", k) for k in range(40)]
    out += [(40, out[3][1], "aa", None, 1), (41, out[3][1] + " more", "aa", "s", 1), (42, None, None, None, None),
            (43, "", "aa", "s", 1), (44, " \n\t ", None, "s", 1), (45, "one", "aa", "s", 1), (46, "12 34", None, "s", 1),
            (47, "repeat this line of text please\n" * 40, "aa", "s", 1)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def test_similar_documents_match_all_pairs(docs, none, rows):
    sets = {}
    for doc, text, *_ in rows:
        w = _words(text)
        sets[doc] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(docs).collect()}
    assert got == {d: (len(s), root[d]) for d, s in sets.items()}
    assert jaccard_components(none).count() == 0


def test_a_chain_of_near_copies_stays_whole_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 4000)
    chain = [(k, " ".join(f"w{j}" for j in range(5 * k, 5 * k + 200))) for k in range(40)]
    far = [(100 + k, " ".join(f"x{k}y{j}" for j in range(50))) for k in range(5)]
    got = {r["doc_id"]: r["component_id"] for r in jaccard_components(spark.createDataFrame(chain + far, "doc_id bigint, text string")).collect()}
    assert got == {**{k: 0 for k, _ in chain}, **{k: k for k, _ in far}}


def _without_repeats(rows, least):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(x[k : k + least] for x in data.values() for k in range(len(x) - least + 1))
    expected = {}
    for doc, x in data.items():
        gone = {k + j for k in range(len(x) - least + 1) if seen[x[k : k + least]] > 1 for j in range(least)}
        kept = bytes(c for k, c in enumerate(x) if k not in gone)
        expected[doc] = (len(x), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest(),
                         kept.decode("utf-8", "ignore"))
    return expected


def test_repeats_match_all_strings(docs, none, rows):
    least = 50
    assert {r[0]: tuple(r)[1:] for r in remove_repeats(docs, least).collect()} == _without_repeats(rows, least)
    assert remove_repeats(none, least).count() == 0


def test_a_passage_in_most_texts_is_searched_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "INDEX_BYTES", 1000)
    groups, whole = [], repeated_spans._shared_spans
    monkeypatch.setattr(repeated_spans, "_shared_spans", lambda docs, least: groups.append(whole(docs, least)) or groups[0])
    passage = " ".join(f"p{k * k}" for k in range(30))
    # made up: own words around the passage, or around a part of it; two pairs share more than the passage
    texts = [f"{_text('aa', k, 9)} {k} {passage[k % 7 * (k % 3):]} {k} {_text('bb', k // 2 if k < 4 else k, 9)}" for k in range(120)]
    texts += [f"left {passage} right", f"left {passage} other", "unlike " + "".join(chr(97 + k * k % 23) for k in range(90))]
    rows = list(enumerate(texts))
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), 50).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _without_repeats(rows, 50)
    sizes = Counter()
    for r in groups[0].collect():
        for anchor, start, end in zip(*(np.frombuffer(x, np.int64).tolist() for x in (r.anchors, r.starts, r.ends))):
            sizes[anchor] += end - start
    assert max(sizes.values()) < 1200


def test_packed_pieces_are_gapless_and_hold_the_tokens(docs, none, rows):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.packed_tokens(docs, capacity=64).collect()
    found, ends = {}, Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]] and r["offset"] + r["length"] <= 64
        ends[r["sequence_id"]] += r["length"]
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + bytes(r["ids"])
    for doc, text, *_ in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[doc] == b"".join(k.to_bytes(4, "little") for k in ids)
    assert packing.pack_documents(none).count() == 0


def test_known_words_are_not_tokenized_again():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    # made up for the test: letters that lower-case to two, marks that the vocabulary adds, no text
    texts = ["İstanbul mañana, don't stop", "one<|endoftext|>two <|ENDOFTEXT|>", None, "stop. One two " * 80]
    expected = [encoder.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in words(pa.array(texts))] == expected
    words.rest()
    assert [ids.tolist() for ids in words(pa.array(texts[2:]))] == expected[2:]
    assert "encoder" not in vars(words)  # the vocabulary was not needed


def test_languages(docs, none, rows):
    model = language_id.train_language_field(docs.filter("doc_id % 5 <> 0"))
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[k]["lang_pred"] == rows[k][2] and 0 <= got[k]["score"] <= 1 for k in range(40))
    assert {got[k]["lang_pred"] for k in (42, 43, 44, 46)} == {language_id.UNDETERMINED}
    assert language_id.identify_languages(none, language_id.train_language_field(none)).count() == 0


def test_scores_count_every_word(spark, docs, none, rows):
    held = docs.selectExpr("*", "doc_id % 7 = 2 AS held_out")
    counts = Counter(w for r in rows if r[0] % 7 != 2 for w in [*_words(r[1]), "\n"])
    for r in class_model.score_texts(held, classes=8).collect():
        words = [*_words(rows[r["doc_id"]][1]), "\n"]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert r["train_tokens"] == sum(counts.values()) and r["score"] < 0
    assert class_model.score_texts(none.selectExpr("*", "false AS held_out")).count() == 0


def test_each_frequent_word_gets_the_class_of_its_neighbours(spark):
    """Two kinds of less frequent words have the same ending and differ only in what stands around them."""
    def words(kind):
        return [f"{kind}{k}word" for k in range(20)]

    def text(kind, before, after):
        return " ".join(f"{before} {w} {after}" for w in [*words(kind), *2 * [f"{kind}{k}" for k in range(550)]])

    lines = spark.createDataFrame([(text("x", "red", "car"),), (text("y", "we", "home"),)] * 12, "text string")
    vocabulary, units, _ = class_model.frequent_words(lines)
    known = spark.sparkContext.broadcast(vocabulary)
    home, _ = class_model.word_classes(class_model._numbered(lines, known), units, 8)

    def classes(kind):
        (hashes, endings), _ = hash_words(pa.array([" ".join(words(kind))]), class_model.ENDING_BYTES)
        return set(home[vocabulary.look_up(hashes, endings)[1]].tolist())

    assert not classes("x") & classes("y")


def test_quality_counts(docs, none):
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    assert got[47]["n_dup_lines"] == 39 and got[47]["n_repeat_words"] == 240 and not got[47]["kept"]
    assert got[42]["n_words"] == 0 and got[42]["base_failed"]
    assert quality_rules.judge_quality(none).count() == 0


def test_quality_limits_follow_the_habits_of_a_source(spark):
    """Made up for the test: one source of plain prose, one that marks up every fifth or so word."""
    def marked(seed, every):
        words = [f"{w}{seed + k}" for k, w in enumerate(_text("aa", seed).split())]
        return " ".join(w + "##" * (every > 0 and k % every == 0) for k, w in enumerate(words))

    rows = [(k, marked(k, 0), "aa", "prose", 0) for k in range(150)]
    rows += [(1000 + k, marked(k, 4 + k % 3), "aa", "markup", 0) for k in range(150)]
    rows += [(2000, marked(7, 5), "aa", "prose", 0), (2001, marked(7, 1), "aa", "markup", 0)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [k for k, ok in kept.items() if not ok] in ([2000, 2001], [2001, 2000])


def test_pseudonyms_keep_formats_and_links(spark):
    """The personal values are made up for the test."""
    text = "x 4111 1111 1111 1111 y 2020-02-29 a.b@mail.example.com (017) 555-7713 97.51.17.173 4111111111111112"
    data = spark.createDataFrame([(1, text), (2, "4111 1111 1111 1111"), (3, None), (4, "")], "doc_id int, text string")
    one, two, three, four = (r["text"] for r in pseudonyms.pseudonymize(data, "key").orderBy("doc_id").collect())
    assert two in one and two != "4111 1111 1111 1111" and three is None and four == ""
    digits = [int(c) for c in two if c.isdigit()][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert "4111111111111112" in one and "2020-02-29" not in one and "a.b@" not in one and "97.51.17.173" not in one


def test_card_numbers_beside_other_numbers_are_replaced(spark):
    """The card numbers are made up for the test."""
    card, dashed, spaced = "4111111111111111", "4111-1111-1111-1111", "4111 1111 1111 1111"
    texts = [card, f"{card} 484", f"{dashed} 12/27", f"no 7 {spaced} 97.5", f"{card} {dashed}", f"{card[:-1]}2 484", f"12  {spaced} - 3", "1" * 30]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r["text"] for r in pseudonyms.pseudonymize(data, "key").orderBy("doc_id").collect()]
    new = got[0]
    fours = [new[k : k + 4] for k in range(0, 16, 4)]
    dashes, spaces = "-".join(fours), " ".join(fours)
    assert new != card and got[1:] == [
        f"{new} 484", f"{dashes} 12/27", f"no 7 {spaces} 97.5", f"{new} {dashes}", texts[5], f"12  {spaces} - 3", texts[7]]


def test_leaked_items_are_found(spark, docs, none):
    item = "which river runs through the northern hills before it meets the wide sea near harbour town answer silver brook water"
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id int, text string")
    leaking = docs.limit(1).selectExpr("99L AS doc_id", f"concat('some words before ', '{item}', ' and after') AS text")
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(leaking), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(99, 1)]
    assert decontamination.find_leaks(none, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_match_only_as_a_whole(spark):
    items = spark.createDataFrame([(1, "silver brook runs north today"), (2, "who wrote blue harbour lights answer")], "item_id int, text string")
    texts = ["we say silver brook runs north today again", "today north of the silver brook it runs", "Who wrote blue harbour lights answer",
             "blue lights answer who wrote of the harbour"]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(data, items).collect()} == {(0, 1), (2, 2)}


def test_archives_round_trip(spark, tmp_path):
    trap = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb"
    pages = spark.createDataFrame([(1, "http://a/ b", trap), (2, None, trap), (3, "u", None), (4, "u", "é")], "page_id int, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "warc"))
    got = {r["metadata"]["fields"].strip(): r["response"] for r in web_archive.read_captures(spark, str(tmp_path / "warc")).collect()}
    assert bytes(got["page-id: 1"]["payload"]).decode() == trap and got["page-id: 2"]["type"] == "revisit"
    assert got["page-id: 2"]["payload_bytes"] == len(trap) and got["page-id: 4"]["payload_bytes"] == 2


def test_main_text_leaves_page_furniture_out():
    page = "<nav><a href=x>Menu</a></nav><div><h2>T</h2><p>Long  text &amp; more<p>Second part</div><div class=comments>No</div><foot"
    assert main_text(page) == "T\n\nLong text & more\n\nSecond part"
    assert main_text("") == ""


def test_a_long_table_of_figures_is_read_whole(spark):
    """The card number is made up for the test."""
    figures = " ".join(str(k % 997) for k in range(50_000))
    data = spark.createDataFrame([(1, f"{figures} 4111111111111111 {figures}"), (2, "4111111111111111")], "doc_id int, text string")
    long, card = (r["text"] for r in pseudonyms.pseudonymize(data, "key").orderBy("doc_id").collect())
    assert card != "4111111111111111" and long == f"{figures} {card} {figures}"
