"""From raw documents to a training corpus, in stages that are each written before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import decontamination, language_id, personal_data, simhash_dedup, source_mixing, tables

# Every stage takes (spark, documents, folder of the input tables) and returns the next documents.
STAGES = [
    ("language identification", language_id.keep_identified),
    ("near-duplicate removal", simhash_dedup.keep_one_per_group),
    ("benchmark decontamination", decontamination.drop_leaks),
    ("personal data redaction", personal_data.redact_personal_data),
    ("source mixing", source_mixing.mix_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.stage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
