"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the
columns it was given; the last returns the place, size and checksum of each
document in the token files.  ``run`` writes what a stage returns to the
shared checkpoint folder and hands the next stage the table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.mixing import take_mix
from tallyline.llm.simhash import drop_near_duplicates
from tallyline.llm.site_quality import drop_bad
from tallyline.llm.storage import stored
from tallyline.llm.token_files import tokenize_corpus
from tallyline.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are badly written, given their source's and language's record."""
    return drop_bad(docs, read_table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles are up to two bits apart."""
    return drop_near_duplicates(docs, width=3, distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), window=10)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks, up to three times."""
    return take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files, with the tokenizer from the folder that ``TOKENIZER_DIR`` names."""
    return tokenize_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token files", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)
