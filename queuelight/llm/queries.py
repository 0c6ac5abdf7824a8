"""Queries that apply the operators to the corpus tables in a data directory, using production parameters.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.llm.contamination import flag_contamination
from queuelight.llm.extraction import extract_main_text
from queuelight.llm.frames import map_text_batches, read_table, table_path
from queuelight.llm.jaccard import cluster_similar_documents
from queuelight.llm.learned_search import LearnedIndex
from queuelight.llm.maxent import score_texts
from queuelight.llm.packing import pack_documents
from queuelight.llm.pieces import encode_pieces, load_piece_model
from queuelight.llm.pivot_search import PivotIndex
from queuelight.llm.quality import QualityModel, fit_quality
from queuelight.llm.repeats import remove_repeats
from queuelight.llm.toxicity import ToxicityModel, fit_toxicity
from queuelight.llm.vectors import quantise
from queuelight.llm.words import Words

REPEAT_WINDOW = 35
POSITIVE_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts, comments and markup."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows, and hash the remaining words."""
    deduped = remove_repeats(read_table(spark, data_dir, "documents"), REPEAT_WINDOW)
    return deduped.select(
        "doc_id", "n_words", "n_removed", words_digest().alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(2, of=7).alias("held_out"), "text"
    )
    return score_texts(docs, training=~F.col("held_out"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A quarter of the labels are held out."""
    return _predict_labels(
        spark,
        data_dir,
        train_toxicity_model(spark, data_dir).score(),
        _in_fold(2, of=4),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return LearnedIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, each with at most one document per source and near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    # Compute the packing columns first so the text column can be pruned before the cluster lookup.
    clustered = cluster_similar_documents(
        _with_packing_columns(docs), shingle_words=5, similarity=0.8
    )
    cluster_id = F.when(F.col("n_shingles") > 0, F.col("component_id").cast("string"))
    return pack_documents(
        clustered, SEQUENCE_TOKENS, cluster=F.coalesce(cluster_id, "same_text")
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text.

    ``model_path`` defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``.
    """
    model = load_piece_model(
        spark,
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    n_pieces = F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("bigint")
    return encoded.select(
        "doc_id", n_pieces.alias("n_pieces"), "piece_ids", "round_trip"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A fifth of the labels are held out."""
    return _predict_labels(
        spark, data_dir, train_quality_model(spark, data_dir).score(), _in_fold(0, of=5)
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every 100th vector, excluding itself.

    Embeddings are quantised in steps of 1/1024.
    """
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise("embedding", 1024)
    )
    return PivotIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity >= 0.9 over three-word shingles."""
    clustered = cluster_similar_documents(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word windows that match the benchmark, and hash the leaked item ids."""
    docs, benchmark = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark, window=10)
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(items, 256).alias("items_sha256")
    return flagged.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality(
        *_load_training_tables(spark, data_dir, "quality", held_out=_in_fold(0, of=5))
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        *_load_training_tables(spark, data_dir, "toxic", held_out=_in_fold(2, of=4))
    )


def pack_by_word_count(docs: DataFrame) -> DataFrame:
    """Pack documents using word count plus one EOS token as the token count. Identical texts form a cluster.

    To pack by a tokenizer's token counts instead, pass those counts to :func:`pack_documents`.
    """
    return pack_documents(
        _with_packing_columns(docs), SEQUENCE_TOKENS, cluster="same_text"
    )


def words_digest() -> Column:
    """Return the SHA-256 hex digest of the words in ``text`` joined by single spaces. Null is treated as empty."""
    return F.sha2(
        F.trim(
            F.regexp_replace(
                F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
            )
        ),
        256,
    )


def _with_packing_columns(docs: DataFrame) -> DataFrame:
    n_tokens = map_text_batches(
        lambda texts: pa.array(Words(texts).counts + 1), "bigint", "text"
    )
    return docs.withColumns(
        {"n_tokens": n_tokens, "same_text": F.hex(F.xxhash64("text"))}
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _load_training_tables(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> tuple[DataFrame, DataFrame]:
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )
    return read_table(spark, data_dir, "documents"), labels


def _predict_labels(
    spark: SparkSession, data_dir: str, score: Column, held_out: Column
) -> DataFrame:
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= POSITIVE_THRESHOLD).cast("int")
    )
