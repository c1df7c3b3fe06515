"""Turn raw documents into packed training sequences.

Each stage gets the documents that the stage before it kept and returns those it keeps itself,
with the same columns; the last returns the packed pieces with their token ids.  Between stages
the documents are stored in the cluster's shared folder, so a lost task never reaches back further.

Ids should be unique.  Rows that repeat an id with the same text count as one document; rows
without an id are kept unless their text repeats exactly.  Further columns pass through unchanged,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etalens.llm.decontamination import drop_contaminated
from etalens.llm.jaccard_join import jaccard_components
from etalens.llm.language_id import UNDETERMINED, identify_languages, train_language_field
from etalens.llm.packing import packed_tokens
from etalens.llm.pseudonyms import pseudonym_key, pseudonymize
from etalens.llm.storage import stored
from etalens.sources.files import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language."""
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in ("lang_pred", "score")}
    labelled = identify_languages(docs.withColumnsRenamed(own), train_language_field(docs))
    known = labelled.filter(F.col("lang_pred") != UNDETERMINED).drop("lang_pred", "score")
    return known.withColumnsRenamed({new: c for c, new in own.items()}).select(docs.columns)


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each set of rows that agree in id and text; only repeated ids are shuffled."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("__id"))
    if repeated.isEmpty():
        return docs
    same = F.col("doc_id").eqNullSafe(F.col("__id"))
    once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, same, "left_anti").union(once)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents connected by a 5-gram similarity of 0.8 or more, keep the one with the smallest id."""
    groups = jaccard_components(docs.filter("doc_id IS NOT NULL"), n=5, percent=80)
    others = groups.filter("doc_id <> component_id").select("doc_id")
    return _without_repeated_rows(docs).join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format."""
    return pseudonymize(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place every piece in a training sequence."""
    return packed_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("similar_documents", keep_one_of_similar),
    ("benchmark_decontamination", drop_leaked_benchmarks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
