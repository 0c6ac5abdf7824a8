"""Pipeline from raw documents to packed training sequences: filter, deduplicate, then pack.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus
tables, whose labels are used to train the classifiers. All stages except the last return documents.

Each stage processes full texts without truncation and returns empty output for empty input. All columns are nullable.
Extra columns of any name pass through unchanged, except in the last stage, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.llm import queries
from queuelight.llm.frames import read_table
from queuelight.llm.jaccard import deduplicate_by_jaccard
from queuelight.llm.repeats import remove_repeats
from queuelight.workspace import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the convolutional quality classifier.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty.
    """
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score() >= queries.POSITIVE_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the Kneser-Ney models classify as non-toxic.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null or empty text
    carries almost no signal, so it is kept unless the prior learned from the labels favours the toxic class.
    """
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score() < queries.POSITIVE_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of five-word shingles, with a threshold of 0.8.

    Each group keeps its smallest id (nulls last), and duplicate rows collapse to one.
    Rows with null or blank text are always kept.
    """
    return deduplicate_by_jaccard(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and recompute ``n_chars``. No documents are dropped.

    Null or empty text is unchanged. A duplicate row counts as another occurrence of its passages.
    """
    deduped_df = remove_repeats(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), queries.REPEAT_WINDOW
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a position in the packed training sequences.

    Long texts are split into chunks, and null or empty text yields only an end-of-document marker.
    Duplicate rows are all packed, each into a different sequence.
    """
    return queries.pack_by_word_count(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
