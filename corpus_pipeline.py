"""From raw documents to packed training sequences.

Each stage works on everything that the one before it kept. `run` writes the
outcome of a stage as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm import fingerprints, language, packing, quality_rules, repeated_text
from sirenflow.session import Scratch


#: A text must be as like its language as this. Of 12,478 held-out documents with 20 words or more the least like had
#: 0.57; letter junk and languages that were never learned have 0.1 to 0.45.
LEAST_LIKENESS = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels.

    A null or empty text has too few words and goes; of repeated rows each is
    judged alike. Columns may have any names.
    """
    rules = quality_rules.learn_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))
    return quality_rules.judge(whole, rules, "row").where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told.

    Texts that are null or without letters go, as do letter junk and languages
    that no document is labelled with. If none has a label, all rows go.
    """
    model = language.learn_languages(docs)
    whole = docs.select(F.struct(*docs.columns).alias("row"), language.predicted_language(model).alias("p"))
    return whole.where((F.col("p.lang") != language.UNKNOWN) & (F.col("p.likeness") >= LEAST_LIKENESS)).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; rows without id stay."""
    copies = fingerprints.near_copies(docs, shingle=3, bits=3).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes or more that earlier ones have.

    A character of which only a part is left goes as a whole.
    """
    left = repeated_text.remove_repeats(docs, others=[c for c in docs.columns if c not in ("doc_id", "text")],
                                        as_text=True)
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return left.select(*(new.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024.

    A null text counts as empty and gives the end mark alone; repeated rows
    are packed each on their own. Columns but doc_id and text are left out.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. What each does with odd rows stands with the stage."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
