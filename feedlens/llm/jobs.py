"""The training-data operators over a folder of tables, ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontaminate, embeddings, extraction, mixing, negatives, repeats, simhash, suffixes, tokens, toxicity, urls, warc, whitening

#: Verdicts on hosts and paths that are known beforehand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document (three-word shingles, three bits)."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, without 50-word passages that an earlier document has, as a digest."""
    kept = repeats.drop_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leak_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that each leaking document holds, and whether the document is to go.

    Every document has a row: ``leaks`` lists the item ids, ``share`` is the greatest share of an item held.
    """
    docs = _table(spark, tables_dir, "documents")
    leaks = decontaminate.benchmark_leaks(docs, _table(spark, tables_dir, "benchmark"))
    found = leaks.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("leaks"), F.max("share").alias("share"))
    return docs.select("doc_id").join(found, "doc_id", "left").withColumn("contaminated", F.col("share").isNotNull())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1, repeating, takes of every document."""
    return mixing.mix_counts(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_repeat=3)


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's definition; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the token-id files."""
    return tokens.token_digests(tokens.write_tokens(_table(spark, tables_dir, "documents"), tokenizer_json()))


def _fold(doc_id: str = "doc_id"):
    """One of four folds of the documents; labels of fold 2 are held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that scores may learn from."""
    return _table(spark, tables_dir, "labels").where(_fold() != 2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, learnt from three quarters of the labels."""
    scores = toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), toxicity_labels(spark, tables_dir))
    return scores.select("doc_id", (_fold() == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL by rules, or by how likely accepted and rejected URLs are to read like it."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of cosine 0.98 and above between vectors of one label, and their groups."""
    found = embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"), least_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record as read back from the archives, in the order of the merged index."""
    return warc.capture_index(warc.write_archives(_table(spark, tables_dir, "pages")))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sound vector on the table's four leading components, one row each, with variance one."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=4)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error"
    )


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; a seventh of the labels is moved on by one, as in noisy data."""
    vectors = _table(spark, tables_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", noisy))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, without strings of 400 bytes that start anywhere else too, as a digest."""
    kept = suffixes.drop_repeats(_table(spark, tables_dir, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
