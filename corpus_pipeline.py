"""From raw documents to packed training sequences, in stages.

Each stage is a function of (spark, docs, base_dir) and works on all documents
that its predecessor kept.  Between stages the documents are written to the
session's shared folder and read again, so a lost executor repeats at most one
stage.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.llm import jaccard, language, lines, packing, quality
from actlens.llm.jobs import in_fold, vocabulary
from actlens.llm.stored import stored
from actlens.operators.relational import checked_broadcast
from actlens.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a base rule or a certified cutoff rejects."""
    measured = stored(quality.measure(docs.select(COLUMNS)), "measured-documents")
    cutoffs = stored(quality.fit_cutoffs(measured, read_table(spark, base_dir, "labels")), "quality-cutoffs")
    return quality.judge(measured, cutoffs).filter("kept").select(COLUMNS)


def language_id(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are not in a known language; fill in missing languages.

    How sure the network must be to drop one is set on all documents of good
    quality that are held out of its training.
    """
    net = language.fit(docs.filter(~in_fold(4, 2)), with_strangers=True)
    good = read_table(spark, base_dir, "labels").filter((F.col("quality") == 1) & in_fold(4, 2))
    clean = docs.filter(F.col("lang").isNotNull()).select("doc_id", "text").join(
        checked_broadcast(good.select("doc_id")), "doc_id", "left_semi")
    cutoff = language.stranger_cutoff(clean, net)
    known = (F.col("lang_pred") != language.UNDETERMINED) | F.col("score").between(1e-9, cutoff)  # 0: no letter
    kept = lambda part: language.identify(part.select(COLUMNS), net).filter(known).select(COLUMNS)
    # stored, so that no task runs two Python workers with a network each
    unnamed = stored(kept(docs.filter("lang is null")), "documents-without-language")
    named = language.identify(unnamed, language.without_strangers(net))
    return kept(docs.filter("lang is not null")).union(named.withColumn("lang", F.col("lang_pred")).select(COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that repeat earlier documents' lines; a document that loses all of them stays, empty."""
    kept = lines.drop_repeated_lines(docs.select(COLUMNS))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = jaccard.near_duplicates(docs)
    others = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.select(COLUMNS).join(checked_broadcast(others, jaccard.ID_LIMIT), "doc_id", "left_anti").select(COLUMNS)


def sequence_packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of token ids."""
    return packing.pack_documents(docs, vocabulary(spark))


STAGES = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
