"""From raw documents to training tokens, in five stages.

``STAGES`` lists (name, function).  Each function takes (spark, docs, folder)
and returns the documents it leaves, with the columns of ``docs``; the last
one returns token ids.  Between stages the documents are written as Parquet,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingkit.llm import jobs, mixing, pieces, quality, secret_scan, simhash
from listingkit.llm.common import read, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    judged = quality.rule_ledger(docs, ledger="quality_ledger")
    return judged.where(quality.passes(jobs.QUALITY_POLICY, "quality_ledger")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS)


def secret_scans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets; every document stays."""
    return secret_scan.mask_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def sentence_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every document into token ids."""
    return pieces.encode(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scans", secret_scans),
    ("source_mixing", source_mixing),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
