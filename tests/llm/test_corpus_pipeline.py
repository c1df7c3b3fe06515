"""The whole pipeline over made-up documents with copies, leaks, odd ids and clashing columns."""

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, lang_pred int"
WORDS = {"aa": "the house and garden of this old town near that river with green trees every summer".split(),
         "bb": "le jardin est dans une petite ville avec des arbres pour les enfants chaque soir".split()}
ITEM = "which river runs through the northern hills before it meets the wide sea near harbour town answer silver brook water"


def _text(lang, seed, n=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + str(pick.randrange(50)) * (pick.random() < 0.3) for _ in range(n))


def _tokens(rows):
    """The pieces of every text put together again, and a check that they fill their sequences without gaps."""
    texts, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["start"] == 0 and r["piece"] == 0
        texts.setdefault(r["doc_id"], []).append(bytes(r["ids"]))
    return texts


def test_every_stage_decides_about_all_rows(spark, table_dir):
    docs = [(k, _text("aa" if k % 2 else "bb", k), "aa" if k % 2 else "bb", "s", 1, f"own {k}", k) for k in range(30)]
    extra = [(50, docs[3][1]), (51, docs[4][1] + " more"), (5, docs[5][1]), (52, None), (53, " 12 "), (54, f"we say {ITEM} today"),
             (None, docs[6][1] + " without an id at all " + _text("aa", 99)), (None, f"{ITEM} once more"), (None, _text("bb", 98)), (None, _text("bb", 98))]
    rows = docs + [(k, x, None, None, None, None, None) for k, x in extra]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{table_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{table_dir}/benchmark.parquet")
    got = _tokens(corpus_pipeline.run(spark, table_dir).collect())
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def ids(text):
        return b"".join(k.to_bytes(4, "little") for k in [*encoder.encode(text, add_special_tokens=False).ids, 1])

    expected = {k: [ids(x)] for k, x, *_ in docs}
    expected[None] = sorted([ids(extra[6][1]), ids(extra[8][1])])
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_stages_keep_the_columns_of_the_documents(spark, table_dir):
    docs = spark.createDataFrame([(k, _text("aa", k), "aa", "s", 1, f"own {k}", k) for k in range(5)], SCHEMA)
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{table_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, table_dir)
        assert kept.schema == docs.schema and {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect()}


def test_an_empty_table_passes_through(spark, table_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{table_dir}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{table_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, table_dir).count() == 0
