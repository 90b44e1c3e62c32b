"""Turn the documents table into packed training batches, stage by stage.

Every stage reads what its predecessor wrote and works on all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.mixing import mixed_documents
from gaugeworks.llm.near_duplicates import drop_near_duplicates
from gaugeworks.llm.packing import default_vocabulary, pack_by_length, token_counter
from gaugeworks.llm.pii import mask_personal_data
from gaugeworks.llm.quality import judge_quality, measure_texts
from gaugeworks.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk by thresholds that follow each language and source."""
    text_key = F.xxhash64("text").alias("text_key")  # tells rows apart that share an id
    measured = stored(measure_texts(docs).select("doc_id", text_key, "lang", "source", "measures"), "measures")
    kept = judge_quality(measured).where("quality.kept").select(F.col("doc_id").alias("kept_id"), "text_key")
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64(docs.text) == kept.text_key), "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id of each group."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, also disguised, by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out sources to their target weights and shuffle them over shards."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Group documents of like length into batches; ``place`` tells copies of a document apart."""
    count = token_counter(spark, default_vocabulary())
    counted = docs.withColumns({"n_tokens": count("text"), "place": F.monotonically_increasing_id()})
    return pack_by_length(stored(counted, "token-counts"), key="place")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_identifiers),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
