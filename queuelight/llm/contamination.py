"""Benchmark contamination detection, using a positional index of the training corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelight.llm.frames import with_lookup_columns
from queuelight.llm.phrase_index import PhraseIndex, term_of, text_id, extract_words
from queuelight.workspace import stage, run_staged


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    index_dir: str | None = None,
) -> DataFrame:
    """Flag the words in each ``text`` that fall within a match of a ``window``-word n-gram from a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII case and any ASCII whitespace or
    punctuation between words. ``slop`` is the maximum number of extra words allowed within a match. All rows of
    ``docs`` are returned with the following columns, which overwrite existing columns of the same name:

    - ``n_words``, the word count; ``n_hit``, the number of words within a match; ``contaminated``, true if any;
    - ``hit_spans``, the maximal spans of those words as (0-based ``first`` word index, length in ``words``);
    - ``item_ids``, the sorted ids of the benchmark items with a matching n-gram.

    Null or empty text has no words in either input, and an item shorter than ``window`` is treated as one n-gram.
    Items with a null id still produce matches but are omitted from ``item_ids``, which is deduplicated. Results
    depend only on the text, whatever its length, so ids may be null and duplicate rows get identical results.
    An empty benchmark flags nothing.

    If ``index_dir`` is set, the index is persisted there and updated incrementally, so later runs with a different
    benchmark or a changed corpus index only new texts. This does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def compute_hits() -> DataFrame:
        index = (
            PhraseIndex.extend(index_dir, docs)
            if index_dir
            else PhraseIndex.build(docs)
        )
        ngrams_df = stage(build_item_windows(benchmark, window))
        phrases_df = stage(
            ngrams_df.select("terms")
            .distinct()
            .withColumn("phrase_id", F.monotonically_increasing_id())
        )
        matches_df = stage(index.find(phrases_df, slop))
        hits_df = (
            matches_df.select("text_id", "phrase_id")
            .distinct()
            .join(ngrams_df.join(phrases_df, "terms"), "phrase_id")
        )
        item_ids_df = hits_df.groupBy("text_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        return index.lengths().join(
            _merge_spans(matches_df).join(item_ids_df, "text_id"), "text_id", "left"
        )

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        spans = F.coalesce(lookup_row["spans"], F.array())
        return {
            "n_words": F.coalesce(lookup_row["n_words"], F.lit(0)),
            "n_hit": F.aggregate(
                spans["words"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
            "contaminated": F.size(spans) > 0,
            "hit_spans": spans,
            "item_ids": F.coalesce(lookup_row["item_ids"], F.array()),
        }

    return with_lookup_columns(
        docs,
        {"text_id": text_id()},
        run_staged(docs.sparkSession, compute_hits),
        build_columns,
    )


def build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (``item_id``, ``terms``) pairs for the ``window``-word n-grams of each benchmark item."""
    items_df = benchmark.select(
        "item_id", F.transform(extract_words("text"), term_of).alias("terms")
    )
    start_pos = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    )
    exploded_df = items_df.filter(F.size("terms") > 0).withColumn("first", start_pos)
    return exploded_df.select(
        "item_id", F.slice("terms", "first", window).alias("terms")
    ).distinct()


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans`` per ``text_id``. Group size is bounded by text length."""
    intervals_df = matches_df.groupBy("text_id", "start").agg(F.max("end").alias("end"))
    window_spec = Window.partitionBy("text_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn("after_gap", F.col("start") > prev_max_end)
    numbered_df = flagged_df.withColumn(
        "span", F.count_if("after_gap").over(window_spec)
    )
    start = F.min("start").cast("bigint")
    end = F.max("end").cast("bigint")
    spans_df = numbered_df.groupBy("text_id", "span").agg(
        start.alias("first"), (end - start).alias("words")
    )
    return spans_df.groupBy("text_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "words"))).alias("spans")
    )
