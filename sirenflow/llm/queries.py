"""The operators of this package applied to the tables of a folder.

Every function takes a session and the folder that holds the Parquet tables
and returns one result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm import (chunks, fill_in_middle, fingerprints, language, line_quality, neighbours, packing, page_text,
                           quality_rules, repeated_text, subwords, url_filter, vector_codes)

#: A rule's domain and path, and what happens to URLs below them.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = _table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    found = repeated_text.remove_repeats(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and by the domains whose names tell unwanted content."""
    pages = _table(spark, sf_dir, "pages")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.telling_domains(pages))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each page."""
    return page_text.extract_text(_table(spark, sf_dir, "pages"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have, found by content-defined chunks."""
    return chunks.remove_repeated_chunks(_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    return fingerprints.near_copies(_table(spark, sf_dir, "documents"), shingle=3, bits=3)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document and whether the learned rules keep it."""
    docs = _table(spark, sf_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, _table(spark, sf_dir, "labels"))
    return quality_rules.judge(docs, rules, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from the three quarters that aren't held out."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, sf_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = subwords.encode_and_decode(_table(spark, sf_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_part_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of eight hex pairs for all vectors, with how far off they are."""
    coded, books = vector_codes.encode(_table(spark, sf_dir, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.lit(vector_codes.digest(books)))


def line_judged_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document from its lines, learned from the four fifths of labels that aren't held out."""
    docs, held_out = _table(spark, sf_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = line_quality.learn_quality(docs, _table(spark, sf_dir, "labels").where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       line_quality.quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is cut and turned for filling in the middle, with digests of the outcome and of the way back."""
    made = fill_in_middle.fill_in_middle(_table(spark, sf_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))
