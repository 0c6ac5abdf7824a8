"""A positional inverted index for phrase and proximity search, using only DataFrame operations.

The index is a persisted table with one posting per word: its ``term``, ``text_id`` and ``position``. It
is bucketed by ``text_id``, so even the most frequent term's posting list is spread over all buckets, and
lists are intersected within each bucket. Phrases are matched starting from their rarest terms:

1. Rank the terms of each phrase by posting list length.
2. Shift the two shortest lists by their terms' offsets and intersect them to get a few candidate start positions.
3. Read the remaining lists only around those candidates and intersect them with the candidates.

As a result, the postings of frequent terms are neither shuffled nor duplicated for each phrase that contains them.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelight import files
from queuelight.llm.frames import text_digest
from queuelight.session import enable_skew_join_optimization
from queuelight.workspace import stage, stage_bucketed

BROADCAST_BYTES = 64 << 20

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_LEADING_TERMS = 2
_LAYOUT_FILE = "layout.json"


def extract_words(text: Column | str) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Normalize a word to its index term by lowercasing A-Z and leaving all other characters unchanged."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def text_id() -> Column:
    """Return the index key for a row's ``text``: the first 128 bits of its SHA-256 digest."""
    return F.substring(text_digest(), 1, 16)


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index whose ``postings`` hold the ``term``, ``text_id`` and 0-based ``position`` of every word."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "PhraseIndex":
        """Index each full ``text``. Duplicates are indexed once, and null or wordless texts have no postings."""
        return cls(stage_bucketed(_build_postings(_select_texts(docs)), "text_id"))

    @classmethod
    def extend(cls, folder: str, docs: DataFrame) -> "PhraseIndex":
        """Append texts that are not yet indexed to the index in ``folder``. Concurrent writers are not supported.

        The bucket count is fixed at creation to the number of shuffle partitions. All postings of a text go to one
        file, so an interrupted run leaves no partially indexed texts, and the next run adds the rest.
        """
        spark = docs.sparkSession
        folder = files.qualify_path(docs.sparkSession, folder)
        texts = _select_texts(docs)
        if not files.exists(spark, layout_path := f"{folder}/{_LAYOUT_FILE}"):
            files.create_json(
                spark,
                layout_path,
                {"buckets": int(spark.conf.get("spark.sql.shuffle.partitions"))},
            )
        if files.exists(spark, f"{folder}/postings"):
            texts = texts.join(
                cls.load(spark, folder).postings.filter(F.col("position") == 0),
                "text_id",
                "left_anti",
            )
        writer = _build_postings(texts).write.bucketBy(
            files.read_json(spark, layout_path)["buckets"], "text_id"
        )
        with _temp_catalog_entry(spark) as table_name:
            writer.options(
                compression="zstd",
                maxRecordsPerFile=0,
                path=f"{folder}/postings/{table_name}",
            )
            writer.saveAsTable(table_name, "parquet")
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Load an index written by :meth:`extend`, preserving its bucketing."""
        num_buckets = files.read_json(spark, f"{folder}/{_LAYOUT_FILE}")["buckets"]
        with _temp_catalog_entry(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} (term string, text_id binary, position int) USING parquet "
                f"OPTIONS (recursiveFileLookup true) CLUSTERED BY (text_id) INTO {num_buckets:d} BUCKETS LOCATION :path",
                {"path": files.qualify_path(spark, f"{folder}/postings")},
            )
            return cls(spark.table(table_name).select("*"))

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each ``text_id`` with at least one word."""
        return self.postings.groupBy("text_id").agg(F.count("*").alias("n_words"))

    def find(
        self, phrases: DataFrame, slop: int = 0, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Find all occurrences of ``phrases``, whose rows hold a unique ``phrase_id`` and an array of ``terms``.

        Terms must appear in order, with at most ``slop`` intervening words in total. Each match is a row of
        ``phrase_id``, ``text_id``, the ``start`` of the first term and the earliest ``end`` (exclusive) for that
        start. Matches may overlap. A phrase that is empty or contains a null term never matches.

        Phrases totaling at most ``broadcast_bytes`` are broadcast. Larger inputs use a shuffle join, where adaptive
        query execution handles the skew from frequent terms. Both strategies give the same result.
        """
        if slop < 0:
            raise ValueError("the slop cannot be negative")
        enable_skew_join_optimization(phrases.sparkSession)
        length = F.size("terms").alias("length")
        phrase_terms = stage(
            phrases.select(
                "phrase_id", length, F.posexplode("terms").alias("offset", "term")
            )
        )
        maybe_broadcast = _make_broadcast_hint(phrase_terms, broadcast_bytes)
        starts = stage(
            self._possible_starts(
                maybe_broadcast(stage(self._rarest(phrase_terms, maybe_broadcast))),
                slop,
            )
        )

        shift = F.explode(
            F.sequence(F.lit(0), F.when(F.col("offset") > 0, slop).otherwise(0))
        )
        candidates = starts.join(
            maybe_broadcast(phrase_terms.drop("length")), "phrase_id"
        ).withColumn("shift", shift)
        candidates = candidates.withColumn(
            "position", F.col("start") + F.col("offset") + F.col("shift")
        )
        matched = candidates.join(
            self._postings_around(starts, slop),
            ["text_id", "position", "term"],
            "left_semi",
        )
        chains = matched.groupBy("phrase_id", "text_id", "start", "length").agg(
            _longest_chain().alias("chain")
        )
        end = (F.col("start") + F.col("length") + F.col("chain.shift")).alias("end")
        return chains.filter(F.col("chain.terms") == F.col("length")).select(
            "phrase_id", "text_id", "start", end
        )

    def _rarest(
        self, phrase_terms: DataFrame, maybe_broadcast: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Select the rarest terms of each phrase, dropping phrases with a term that is missing from the index."""
        term_postings = self.postings.join(
            maybe_broadcast(phrase_terms.select("term").distinct()), "term", "left_semi"
        )
        with_counts = phrase_terms.join(
            term_postings.groupBy("term").count(), "term", "left"
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        rank = F.row_number().over(rarity_window)
        min_count = F.first("count").over(rarity_window)
        ranked = with_counts.select(
            *phrase_terms.columns, rank.alias("rank"), min_count.alias("least")
        )
        return ranked.filter(
            (F.col("rank") <= _LEADING_TERMS) & F.col("least").isNotNull()
        ).drop("least")

    def _possible_starts(self, rarest_terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate start positions by intersecting the posting lists of each phrase's rarest terms."""
        max_start = F.col("position") - F.col("offset")
        start = (
            F.explode(F.sequence(max_start - slop, max_start)) if slop else max_start
        )
        candidates = (
            self.postings.join(rarest_terms, "term")
            .withColumn("start", start)
            .filter(F.col("start") >= 0)
        )
        num_matched = F.bit_count(F.bit_or(F.expr("shiftleft(1, rank)"))).alias(
            "agreeing"
        )
        match_counts = candidates.groupBy(
            "text_id", "phrase_id", "start", "length"
        ).agg(num_matched)
        return match_counts.filter(
            F.col("agreeing") == F.least("length", F.lit(_LEADING_TERMS))
        ).drop("agreeing")

    def _postings_around(self, starts: DataFrame, slop: int) -> DataFrame:
        """Filter each text's postings to the range from its first candidate start to its last possible end."""
        last_position = F.max(F.col("start") + F.col("length") + (slop - 1)).alias(
            "last"
        )
        position_ranges = starts.groupBy("text_id").agg(
            F.min("start").alias("first"), last_position
        )
        # A hash join streams the bucketed postings without sorting them.
        joined = self.postings.join(position_ranges.hint("shuffle_hash"), "text_id")
        return joined.filter(
            F.col("position").between(F.col("first"), F.col("last"))
        ).drop("first", "last")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(text_id().alias("text_id"), F.col("text").cast("string"))


def _build_postings(texts: DataFrame) -> DataFrame:
    unique_texts = texts.dropDuplicates(["text_id"])
    words = unique_texts.select(
        "text_id", F.posexplode(extract_words("text")).alias("position", "word")
    )
    return words.select(term_of(F.col("word")).alias("term"), "text_id", "position")


@contextmanager
def _temp_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name for declaring a bucket spec. Query plans keep the spec, and files survive the drop."""
    table_name = f"queuelight_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _make_broadcast_hint(
    phrase_terms: DataFrame, broadcast_bytes: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a broadcast hint for DataFrames no larger than ``phrase_terms``, or a no-op if it exceeds the threshold."""
    (size_bytes,) = phrase_terms.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return F.broadcast if (size_bytes or 0) <= broadcast_bytes else lambda df: df


def _longest_chain() -> Column:
    """Aggregate the ``offset`` and ``shift`` of one start's matches into the number of ``terms`` matched in order.

    Terms are in order if their shifts are non-decreasing. Greedily taking the smallest ``shift`` leaves the most slop.
    """

    def extend_chain(chain: Column, term: Column) -> Column:
        is_next = (term["offset"] == chain["terms"]) & (term["shift"] >= chain["shift"])
        extended = F.struct(
            (chain["terms"] + 1).alias("terms"), term["shift"].alias("shift")
        )
        return F.when(is_next, extended).otherwise(chain)

    sorted_matches = F.sort_array(F.collect_list(F.struct("offset", "shift")))
    return F.aggregate(
        sorted_matches,
        F.struct(F.lit(0).alias("terms"), F.lit(0).alias("shift")),
        extend_chain,
    )
