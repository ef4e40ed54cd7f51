"""The corpus operations over a folder of tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrise.llm.bpe import encode_texts
from wattrise.llm.licenses import detect_licenses
from wattrise.llm.neighbours import nearest_neighbours
from wattrise.llm.periodic import periodic_runs
from wattrise.llm.phrases import NEAR, find_contamination
from wattrise.llm.pii import find_personal_data
from wattrise.llm.quality import fit_quality, held_out, score_quality
from wattrise.llm.repeats import repeated_passages
from wattrise.llm.resampling import resample
from wattrise.llm.simhash import near_duplicates
from wattrise.llm.urls import judge_urls, rule_of
from wattrise.llm.warc import normalise_archives, read_index, read_records, with_revisits, write_archives
from wattrise.session import scratch_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), decoded="decoded")
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _labels(found: str) -> F.Column:
    return F.array_join(F.array_sort(F.array_distinct(F.expr(found))), ",")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and detections of every document; the score is that of its surest detection."""
    found = detect_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))
    priorities = F.expr("transform(concat(base, detections), d -> d.priority)")
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").cast("bigint").alias("first_word"),
        F.array_max("base.first_word").cast("bigint").alias("last_word"),
        _labels("base.label").alias("base_labels"),
        _labels("concat(base.label, detections.label)").alias("labels"),
        (F.coalesce(F.array_max(priorities), F.lit(0)) / 100.0).cast("double").alias("score"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = found.withColumn("plain", F.expr("filter(spans, s -> s.plain)"))

    def joined(spans: str) -> F.Column:
        return F.expr(f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")

    def count(kind: str) -> F.Column:
        return F.expr(f"cast(size(filter(plain, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(joined("plain"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        F.expr("cast(size(spans) - size(plain) as bigint)").alias("n_disguised"),
    )


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives, normalised, and read back from its own record."""
    folder = scratch_root(spark, "warc")
    pages = with_revisits(table(spark, tables_dir, "pages"))
    written = write_archives(pages, f"{folder}/single-stream")
    archives = normalise_archives(written, f"{folder}/single-stream", f"{folder}/by-record")
    return read_records(read_index(archives, f"{folder}/by-record"), f"{folder}/by-record")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, by a model fitted without the held-out fifth."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, table(spark, tables_dir, "labels"))
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat an earlier document's text, with their places."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, word for word or nearly so, and in which."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), near=NEAR)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
        F.array_join("near_item_ids", ",").alias("near_items"),
    )


#: Host rules of the page filter: whole suffixes, with exceptions for some of their sections.
PAGE_RULES = [
    rule_of("allow", "org/"),
    rule_of("block", "example.org/es/"),
    rule_of("block", "example.org/en/1"),
    rule_of("allow", "com/fr/"),
    rule_of("block", "com/de/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by rules for its URL or, where none fits, by how the URL looks."""
    return judge_urls(table(spark, tables_dir, "pages"), PAGE_RULES)


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the benchmark texts."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the strongest one, and digests of all and of what stays."""
    found = periodic_runs(documents.select("doc_id", "text"))
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    best = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
