"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and returns one row per document, vector
or page.  Tokenizer files come from the folder in the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.llm import (embedding_dedup, line_dedup, mixing, phrase_index, pieces, quality, reverse_search, secret_scan,
                            simhash, token_counts, toxicity, warc)
from listingkit.llm.common import read, stored
from listingkit.session import run_folder

TOKEN_LIMIT = 512
SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4
LEAST_COSINE = 0.98
#: The policy that decides what stays in the corpus.
QUALITY_POLICY = "v2"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents not held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    learned = ~F.coalesce(_held_out(F.col("doc_id")), F.lit(True))
    model = toxicity.train(docs.where(learned), labels.where(learned))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it is over the limit."""
    counted = token_counts.token_counts(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier place in the corpus holds."""
    return line_dedup.without_repeats(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and the verdict of the current quality policy."""
    return quality.rule_ledger(read(spark, folder, "documents")).select(
        "doc_id", *[f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), F.col("ledger.failed").alias("failed_rules"))


def quality_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule of the pipeline's quality policy: documents it fails, fails alone, and that would stay without it."""
    ledgers = stored(quality.rule_ledger(read(spark, folder, "documents")).select("doc_id", "ledger"), "quality-ledger")
    return quality.ablation(ledgers, QUALITY_POLICY)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, and where they are."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["order"] < len(secret_scan.BASE_RULES))
    return found.select("doc_id", *[of(rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES],
                        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of near duplicates of every embedding."""
    return embedding_dedup.near_vectors(read(spark, folder, "embeddings"), LEAST_COSINE).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives in the work folder."""
    path = run_folder(spark, "warc")
    warc.write_warc(warc.with_revisits(read(spark, folder, "pages")), path)
    records = warc.read_records(spark, path)
    # Only the metadata is looked into, so the pages themselves stay out of the joins.
    captures = warc.assemble(records.withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload"))))
    field = lambda name: F.regexp_extract(F.decode("metadata.payload", "UTF-8"), rf"(?m)^{name}: (-?\d+)", 1)
    return captures.select(
        F.nullif(field("page_id"), F.lit("")).cast("long").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.nullif(field("refers_to"), F.lit("")).cast("long").alias("refers_to"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = phrase_index.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return reverse_search.best_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
