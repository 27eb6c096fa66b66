"""From raw documents to token-id files: the stages of a training corpus, in order.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import jobs
from feedlens.llm.graph import stored


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return jobs.toxicity.drop_toxic(docs, jobs.toxicity_labels(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id."""
    return jobs.simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return jobs.decontaminate.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return jobs.mixing.mix_documents(docs, weights=(5, 2, 1), max_repeat=3)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token-id files, with the place, length and checksum of every document read back from them."""
    return jobs.tokens.token_digests(jobs.tokens.write_tokens(docs, jobs.tokenizer_json()))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
