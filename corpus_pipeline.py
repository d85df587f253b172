"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it
kept.  Its result is written and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlab.llm.common import store
from flowlab.llm.decontaminate import drop_contaminated
from flowlab.llm.packing import pack
from flowlab.llm.quality import keep_good
from flowlab.llm.secret_scan import mask_secrets
from flowlab.llm.simhash import keep_one
from flowlab.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality rules judge good."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles differ in at most 2 bits."""
    return keep_one(docs, shingle=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs.select("doc_id", "text"), vocabulary)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
