"""Detect and collapse periodic runs, such as the repetition loops produced by crawlers or text generators.

Texts are processed independently, in a single pass with no shuffle. Each word of a text is appended to the suffix
automaton in :mod:`queuelight.llm.squares`, which finds the runs of all periods at once.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from queuelight.llm.arrays import coverage_mask, to_list_array
from queuelight.llm.frames import map_text_batches
from queuelight.llm.squares import find_maximal_runs
from queuelight.llm.words import Words

_RESULT_FIELDS = {
    "text": "string",
    "n_words": "bigint",
    "n_dropped": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
}


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Find the periodic runs in each full ``text`` and remove every word that follows a run's first period within it.

    A run is a maximal span of words that repeats with some minimal period and is at least two periods and
    ``min_length`` words long. Runs may overlap or nest. Words are compared exactly, ignoring the whitespace between
    them, and the remaining text keeps its formatting. Every row is returned with three added columns, which
    overwrite any of the same name: ``n_words`` (before removal), ``n_dropped``, and ``runs``, an array of ``start``
    (0-based), ``length`` and ``period``, sorted by start and then period.

    Null and empty texts have no runs and are unchanged. No other column is read, so duplicate rows get identical
    results, and empty input gives empty output. A task needs about 500 bytes per word of its longest text.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    collapsed = map_text_batches(
        partial(_collapse_runs, min_length), f"struct<{fields_ddl}>", "text"
    )
    return docs.withColumns({name: collapsed[name] for name in _RESULT_FIELDS})


def _collapse_runs(min_length: int, texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    run_records = [
        (row, text_start + start, length, period)
        for row, (text_start, text_end) in enumerate(pairwise(words.bounds.tolist()))
        for start, length, period in find_maximal_runs(
            words.between(text_start, text_end)
        )
        if length >= min_length
    ]
    row, start, length, period = np.array(run_records, np.int64).reshape(-1, 4).T
    drop_mask = coverage_mask(start + period, start + length, len(words))
    runs = pa.StructArray.from_arrays(
        [start - words.bounds[row], length, period], ["start", "length", "period"]
    )
    columns = [
        words.without(drop_mask),
        words.counts,
        np.diff(np.searchsorted(np.flatnonzero(drop_mask), words.bounds)),
        to_list_array(runs, np.bincount(row, minlength=len(texts))),
    ]
    return pa.StructArray.from_arrays(columns, list(_RESULT_FIELDS))
