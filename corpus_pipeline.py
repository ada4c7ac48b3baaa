"""Turn raw documents into packed training sequences.

Each stage takes all documents that the one before kept and is written as
Parquet, so a stage that fails can start again from its input.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from rankforge.functions.storage import stored
from rankforge.llm import disclosure, mixing, near_duplicates, packing, quality_rules
from rankforge.llm.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Generalise personal data and the terms that disclose it."""
    return disclosure.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target, small ones repeatedly."""
    return mixing.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack_documents(docs, "doc_id", tokenizer)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
