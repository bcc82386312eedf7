"""Jobs over a folder of corpus tables (<name>.parquet): each runs one operator over a whole table.

Results identify texts by digests (SHA-256, CRC-32) instead of repeating them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import (
    byte_pairs,
    highest_products,
    language_id,
    markov_language_model,
    near_duplicates,
    nearest_vectors,
    ranked_search,
    repeated_passages,
    source_mix,
    token_files,
    toxicity,
)
from feira.session import new_output_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds of the documents, 0 to 4, by their number."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every page, with host, declared language and probability."""
    return language_id.page_languages(_table(spark, source_dir, "pages"), _table(spark, source_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document, how many of them repeated passages of 35 words cover, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text"), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 1, 2, 3 takes from each document."""
    return source_mix.mix_sources(_table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document under a model that has not seen the labels of fold 0."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.toxicity_model(documents, _table(spark, source_dir, "labels").where(fold() != 0))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encode_and_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    return byte_pairs.encode_and_decode(_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def search_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of each document under links of 80% common shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, percent=80)


def write_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from the written token files."""
    folder = new_output_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), folder, byte_pairs.vocabulary_path(name="word_bpe_49k.json"))
    return token_files.with_checksums(token_files.read_token_files(spark, folder))


def search_highest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector."""
    vectors = _table(spark, source_dir, "embeddings")
    return highest_products.highest_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def score_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of each document under a hidden Markov model that has not seen fold 1."""
    scores = markov_language_model.language_model_scores(_table(spark, source_dir, "documents"), F.coalesce(fold() != 1, F.lit(True)))
    return scores.withColumn("held_out", ~F.col("learning")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def search_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    items = _table(spark, source_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return ranked_search.ranked_search(_table(spark, source_dir, "documents"), items, k=50).withColumnRenamed("query_id", "item_id")
