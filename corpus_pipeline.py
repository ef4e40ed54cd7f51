"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the same
columns; the last returns token ids. ``run`` writes every stage's result to the shared
checkpoint folder and continues from there, so a lost executor repeats only its own
tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrise.llm.bpe import encode_texts
from wattrise.llm.common import stage_table
from wattrise.llm.phrases import NEAR, find_contamination
from wattrise.llm.pii import mask_personal_data
from wattrise.llm.quality import fit_quality, score_quality
from wattrise.llm.queries import table
from wattrise.llm.simhash import near_duplicates

#: Documents less likely than this to be good are rejected.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    model = fit_quality(docs, table(spark, tables_dir, "labels"))
    score = "quality" + "_" * max(map(len, docs.columns))  # a name that no column can have
    scored = score_quality(docs, model, score=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    copies = near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark items cover a twentieth or more, word for word or nearly so."""
    found = find_contamination(docs, table(spark, tables_dir, "benchmark"), near=NEAR)
    return docs.join(found.where("nearly_contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit integers, and their number."""
    encoded = encode_texts(docs.select("doc_id", "text"), ids="ids")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_identifiers),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the token ids of those that stay."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
