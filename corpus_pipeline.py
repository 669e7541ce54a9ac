"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pseudonymize, tokenize.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs,
folder)`` that works on all documents its predecessor kept; all but the last
return the columns of ``documents``.  ``run`` applies them to a folder's
documents and writes every step's result, so a lost job resumes from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import bpe, contamination, language, near_duplicates, pseudonyms, queries
from transitlake.llm.columns import prepare_workers
from transitlake.llm.components import written
from transitlake.session import new_run_folder
from transitlake.sources.tables import read_table

#: Texts further than this from every known language are rejected.  Held-out texts in known languages, short ones too,
#: score above it; most texts of more than a few lines in unknown languages score below.
LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike any language that the corpus is labelled with.

    A corpus without any label says nothing about which languages are wanted, so all of it stays.
    """
    prepare_workers(spark)
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs
    found = language.identify_language(F.col("text"), profiles)
    kept = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return kept.where((F.col("found.lang_pred") != language.UNKNOWN)
                      & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that is alike in shingles of five words."""
    prepare_workers(spark)
    return near_duplicates.without_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.without_passages(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    replaced = docs.withColumn("text", pseudonyms.pseudonymize(F.col("text"), queries.pseudonym_key(spark)))
    return replaced.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text; the text is what they decode to."""
    prepare_workers(spark)
    coded = bpe.encode_and_decode(docs, bpe.ByteLevelBPE(spark, queries.vocabulary(spark)), decoded_as="text")
    return coded.withColumn("text", F.decode("text", "UTF-8"))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    output = new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), f"{output}/{number}")
    return docs
