"""The text operators applied to the tables of a data folder.

Every function takes ``(spark, folder)`` and returns a DataFrame over whole
tables.  Folders hold ``documents``, ``pages``, ``embeddings``, ``benchmark``
and ``labels`` as Parquet.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import (bpe, contamination, language, main_text, near_duplicates, nearest_vectors, pseudonyms,
                             quality, repeats, secrets, token_alignment, toxicity)
from transitlake.llm.columns import prepare_workers
from transitlake.sources.tables import read_table


def vocabulary(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Is a document in the fold that nothing is learned from?"""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    prepare_workers(spark)
    pages = read_table(spark, folder, "pages")
    text = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    prepare_workers(spark)
    return nearest_vectors.top_inner_products(
        read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, on shingles of two words."""
    prepare_workers(spark)
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes that a smaller document has too."""
    prepare_workers(spark)
    cut = repeats.without_repeats(read_table(spark, folder, "documents"), least=50)
    lengths = F.transform("removed", lambda run: (run["end"] - run["start"]).cast("long"))
    return cut.select("doc_id", "n_bytes",
                      F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of pseudonyms: the session setting ``spark.transitlake.pseudonymKey``.

    Without it the session gets a random key, so that nobody can undo the
    pseudonyms; they are then linked within the session only.
    """
    setting = "spark.transitlake.pseudonymKey"
    if not spark.conf.get(setting, ""):
        spark.conf.set(setting, token_hex(32))
    return spark.conf.get(setting)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.withColumn("text", pseudonyms.pseudonymize(F.col("text"), pseudonym_key(spark)))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return contamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, bpe.ByteLevelBPE(spark, vocabulary(spark)))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return docs.withColumn("found", language.identify_language(F.col("text"), profiles)) \
        .select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fold."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 3, 1)).select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets.secret_spans(spark, F.col("text"), vocabulary(spark)).alias("spans"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        "doc_id", *(of_kind(kind) for kind in secrets.KINDS),
        F.sha2(secrets.spans_text(known), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary meet in every document, weighted over the corpus."""
    prepare_workers(spark)
    files = [token_alignment.read_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokenizers(read_table(spark, folder, "documents"), *files)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 5, 0)).select("doc_id", "quality")
    model = quality.train(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                         quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
