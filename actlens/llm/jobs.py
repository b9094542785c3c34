"""The corpus operators over a folder of tables.

Each job reads whole tables and returns one row per input row with compact
columns (counts, digests, verdicts); the operators return texts and ids.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.llm import bpe, jaccard, language, lines, packing, quality, simhash, topk, toxicity, urls, warc
from actlens.llm.stored import stored
from actlens.session import fresh_path
from actlens.sources.tables import read_table


VOCABULARY = "byte_bpe_50k.json"


def vocabulary(spark: SparkSession, folder: str | None = None) -> bpe.Vocabulary:
    """The byte-level vocabulary in a folder of tokenizer files, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.read_vocabulary(spark, folder if "://" in folder else f"file://{folder}", VOCABULARY)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's word and line counts and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(quality.measure(docs).drop("text"), "text-measures")
    cutoffs = quality.fit_cutoffs(measured, read_table(spark, base_dir, "labels"))
    return quality.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language as predicted from its text; a quarter of them is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    net = language.fit(docs.filter(~in_fold(4, 2)))
    return language.identify(docs.select("doc_id", "text"), net).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def line_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many lines repeat earlier documents' lines, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by its smallest document."""
    return jaccard.near_duplicates(read_table(spark, base_dir, "documents"))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document linked to it by close fingerprints."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary(spark))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocab = vocabulary(spark)
    encoded = bpe.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocab).drop("text")
    return bpe.decode(encoded, vocab).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return topk.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))


TOXIC_FROM = 0.7


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's chance of being toxic; a third of them is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels").filter(~in_fold(3, 1)))
    return toxicity.score(docs, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


URL_RULES = [(urls.ALLOW, "org/"), (urls.BLOCK, "example.org/es/"), (urls.BLOCK, "example.org/en/1"),
             (urls.ALLOW, "com/fr/"), (urls.BLOCK, "com/de/")]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by curated rules or else by rules mined from them."""
    return urls.judge(read_table(spark, base_dir, "pages"), URL_RULES)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records of this moment in the shared folder and list the captures read back."""
    path = fresh_path(spark, "archives")
    pages = read_table(spark, base_dir, "pages")
    warc.write_archives(pages.select("page_id", "url", F.col("html").alias("payload"), F.lit(int(time.time())).alias("captured")), path)
    return warc.read_captures(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
