"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.languages import fit_languages, held_out, identify_language
from gaugeworks.llm.mixing import mix_sources
from gaugeworks.llm.near_duplicates import near_duplicate_groups
from gaugeworks.llm.nearest import nearest_neighbours
from gaugeworks.llm.ngram_join import joined_documents
from gaugeworks.llm.packing import default_vocabulary, pack_by_length, token_counter
from gaugeworks.llm.passages import cut_repeated_passages
from gaugeworks.llm.pii import KINDS, find_personal_data, span_text
from gaugeworks.llm.quality import judge_quality, measure_texts
from gaugeworks.llm.storage import stored
from gaugeworks.llm.warc import read_archives, write_archives
from gaugeworks.llm.whitening import whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count openly written identifiers per document, and list these and disguised ones."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.col("pii.plain")
    counts = [F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(plain), 256).alias("base_sha256"), span_text(F.col("pii.spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 20 words and more that the corpus already has, per document."""
    kept = cut_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the adaptive quality rules, per document."""
    measured = stored(measure_texts(table(spark, folder, "documents")).select("doc_id", "lang", "source", "measures"), "measures")
    return judge_quality(measured).select("doc_id", *(f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "quality.base_failed", "quality.kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mix = mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents; the one with the smallest id stays."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, repeated payloads as revisits, and read the archives back."""
    records = read_archives(write_archives(table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled ones outside a held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(docs.doc_id)))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected")


def length_batches(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Batches of documents of like length in tokens, with the least padding."""
    docs = table(spark, folder, "documents")
    count = token_counter(spark, vocabulary or default_vocabulary())
    return pack_by_length(stored(docs.select("doc_id", count("text").alias("n_tokens")), "token-counts"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the four directions of largest variance."""
    return whiten(table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share nearly all of their four-word n-grams."""
    return joined_documents(table(spark, folder, "documents"))
