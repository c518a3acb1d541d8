"""Prepare a corpus for training: five stages, each stored before the next reads it.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.  Every stage but
the last returns these columns, so stages can be run again from what the one before stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.contamination import find_benchmark_passages, judge_contamination
from eodlake.llm.id_marks import split_by_ids
from eodlake.llm.language import UNKNOWN, identify_language, learn_profiles
from eodlake.llm.piece_encoding import encode_texts, load_pieces
from eodlake.llm.secrets import find_secrets, redact
from eodlake.llm.shingle_join import near_duplicates
from eodlake.sources.snapshots import run_folder, write_snapshot
from eodlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose language can be told; texts without any letter go.

    Where no document has a ``lang`` to learn from, none is rejected.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs
    return identify_language(docs, profiles).filter(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (five-word shingles, 80 per cent).

    Rows are told apart by a number of their own, stored with them, so missing or repeated
    ids lose no text.  A row without an id stays only if no row of its group has one.
    Texts without any word are in no group and stay.
    """
    folder = run_folder(spark, "near_duplicates")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    rows = write_snapshot(numbered, folder, "rows")
    groups = near_duplicates(rows.select("row", "doc.text"), id_col="row")
    ids = rows.select("row", F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id")
    members = write_snapshot(groups.join(ids, "row").select("component_id", "unnamed", "doc_id", "row"), folder, "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("unnamed", "doc_id", "row")).alias("first"))
    copies = write_snapshot(members.join(first.select("first.row"), "row", "left_anti").select("row"), folder, "copies")
    # Most rows are no copies and stay where they are.
    unsure, kept = split_by_ids(rows, copies, "row")
    return kept.unionByName(unsure.join(copies, "row", "left_anti")).select("doc.*")


def uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which at least one word in twenty lies in a benchmark passage.

    Only hashes of their ids and texts travel to the join, so rows that share an id are judged apart.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_benchmark_passages(docs.select(key.alias("key"), "text"), read_table(spark, tables, "benchmark"), id_col="key")
    bad = judge_contamination(found).filter("contaminated").select("key")
    return docs.join(bad, key == bad["key"], "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put a mark in place of every secret; ``n_chars`` follows.  No document goes; a NULL text stays NULL."""
    clean = find_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed.cast("long")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the piece ids of every text; a NULL or empty text has none."""
    return encode_texts(docs, load_pieces())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("secret redaction", without_secrets),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder ``tables``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, tables, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_snapshot(stage(spark, docs, tables), folder, f"stage_{k + 1}")
    return docs
