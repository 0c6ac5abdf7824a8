"""Size-bounded sampling of labelled documents for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``.

    ``labels_df`` has ``doc_id`` and a ``label`` of 0 or 1. Other labels and null ids are ignored, an id
    with both labels counts as 1, and null text is treated as empty. Rows are sampled by a hash of their id, so
    the sample does not depend on partitioning. Returns ``text``, ``label`` and ``lot``, a hash of the text used
    for ordering and fold assignment.
    """
    valid_labels_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels_df = deduped_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )

    texts_df = docs_df.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    texts_df = texts_df.withColumn("lot", F.xxhash64("text"))
    sizes_df = texts_df.join(F.broadcast(sampled_labels_df), "doc_id").groupBy(
        "lot", "label"
    )
    sizes_df = sizes_df.agg(
        F.min("doc_id").alias("doc_id"), F.max(F.octet_length("text")).alias("bytes")
    )
    sizes = sizes_df.orderBy("lot", "label").limit(max_rows).toArrow()

    fits_budget, remaining_bytes = [], max_bytes
    for size in sizes["bytes"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected_df = docs_df.sparkSession.createDataFrame(
        sizes.filter(fits_budget) if fits_budget else sizes, sizes_df.schema
    )
    return (
        texts_df.join(F.broadcast(selected_df), ["doc_id", "lot"])
        .select("text", "label", "lot")
        .distinct()
    )
