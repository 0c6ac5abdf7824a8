"""Small synthetic corpora for tests."""

import html
import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally, added to test inputs to check for name collisions.
CONFLICTING_COLUMNS = "at bucket digest doc found hits id label lot node number parts row shard size token vector version".split()

_SYLLABLES = "ba be do fi ga ke la lo mi na nu po ra se ti vo ña é".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_article_text(page_html: str | None) -> str:
    """Extract the text of a sample page. Every sample page has a single plain ``article`` element."""
    article = (
        (page_html or "")
        .partition("<article>")[2]
        .partition("</article>")[0]
        .replace("<br>", " ")
    )
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", block)).split()
        for block in re.split("</?(?:p|h1)>", article)
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def prose(rng: random.Random, words: int) -> list[str]:
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return [word + rng.choice(["", "", "", "", "", ",", "."]) for word in random_words]


def brute_force_runs(words: Sequence, min_length: int) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each periodic run by comparing ``words`` with shifted copies."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_length, 2 * period)):
            periods.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def with_stale_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add placeholder columns that the operator under test should overwrite."""
    return df.withColumns(dict.fromkeys(output_columns, F.lit("stale")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )
