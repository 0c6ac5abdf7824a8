"""Test the positional index and benchmark decontamination against a brute-force phrase search."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from queuelight.llm.contamination import flag_contamination
from queuelight.llm.phrase_index import PhraseIndex, text_id
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    lowered,
    prose,
    with_conflicting_columns,
)
from tests.support import configured, make_df, get_physical_plan, rows_of


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def occurrences(terms, phrase, slop):
    for start in (
        pos for pos, term in enumerate(terms) if phrase and term == phrase[0]
    ):
        matched = 0
        for pos, term in enumerate(terms[start : start + len(phrase) + slop], start):
            matched += term == phrase[matched]
            if matched == len(phrase):
                yield start, pos + 1
                break


def benchmark(spark, items, id_type="bigint"):
    return with_conflicting_columns(
        make_df(spark, f"item_id {id_type}, text string", items)
    )


@pytest.mark.parametrize(("slop", "broadcast_bytes"), [(0, 1 << 20), (3, 0)])
def test_phrase_and_proximity_matches(spark, slop, broadcast_bytes):
    rng = random.Random(slop)

    def sample_terms(max_length):
        return rng.choices(
            "abcdef", weights=[20, 9, 5, 3, 2, 1], k=rng.randint(0, max_length)
        )

    texts = [sample_terms(80) for _ in range(40)]
    phrases = [sample_terms(6) for _ in range(60)] + [
        ["a", "unseen"],
        ["a", None],
        None,
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        phrases_df = make_df(
            spark, "phrase_id int, terms array<string>", enumerate(phrases)
        )
        matches_df = PhraseIndex.build(docs_df).find(phrases_df, slop, broadcast_bytes)
        matches_df = matches_df.join(
            docs_df.withColumn("text_id", text_id()), "text_id"
        )
        actual = rows_of(matches_df, "phrase_id", "doc_id", "start", "end")
    assert actual == [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, terms in enumerate(texts)
        for span in occurrences(terms, phrase, slop)
    ]


def test_postings_search_uses_bucketed_scan_without_python_udfs(spark):
    index = PhraseIndex.build(documents(spark, [(1, "one two three")]))
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        matches_df = index.find(
            make_df(
                spark, "phrase_id int, terms array<string>", [(1, ["two", "three"])]
            )
        )
        search_plan, lengths_plan = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in (matches_df, index.lengths())
        )
    assert "Bucketed: true" in search_plan and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", search_plan
    )
    assert "Exchange" not in lengths_plan


@pytest.mark.parametrize(("window", "slop"), [(10, 0), (4, 1)])
def test_hits_match_brute_force_when_a_third_of_docs_share_a_passage(
    spark, window, slop
):
    rng = random.Random(window)
    items = [prose(rng, rng.choice([1, 3, 10, 11, 25, 40])) for _ in range(12)]
    items += [items[-1] + prose(rng, 3), prose(rng, 30)]
    texts = []
    for n in range(90):
        words = prose(rng, rng.randrange(40)) + (items[-1] if n % 3 == 0 else [])
        for item in rng.sample(items, rng.randrange(3)):
            excerpt = item[rng.randrange(3) :][: rng.randint(8, 40)]
            noisy_excerpt = [
                rng.choice([word, word.title(), f"({word})"]) for word in excerpt
            ]
            noisy_excerpt.insert(
                rng.randint(0, len(noisy_excerpt)), rng.choice(["", "--", "odd"])
            )
            words += noisy_excerpt + prose(rng, rng.randrange(2))
        texts.append(" ".join(words))
    items = list(enumerate(map(" ".join, items)))
    flagged_rows = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items), window, slop
    ).collect()

    assert len(flagged_rows) == len(texts) and 30 < sum(
        row.contaminated for row in flagged_rows
    ) < len(texts)
    for row in flagged_rows:
        terms, hit_positions, leaked_item_ids = (
            extract_terms(texts[row.doc_id]),
            set(),
            set(),
        )
        for item_id, item in (
            (item_id, extract_terms(text)) for item_id, text in items
        ):
            for offset in range(max(len(item) - window + 1, 1)):
                for start, end in occurrences(
                    terms, item[offset : offset + window], slop
                ):
                    hit_positions |= set(range(start, end))
                    leaked_item_ids.add(item_id)
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(terms),
            len(hit_positions),
            bool(hit_positions),
        )
        assert row.item_ids == sorted(leaked_item_ids)
        assert [
            pos
            for offset, length in row.hit_spans
            for pos in range(offset, offset + length)
        ] == sorted(hit_positions)
        assert len(row.hit_spans) == sum(
            pos - 1 not in hit_positions for pos in hit_positions
        )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "?! --"),
        *[(None, "A_b, c")] * 2,
        (4, "École ÉCOLE école🙂"),
        (4, "b a"),
        (5, long_text),
    ]
    items = [
        ("x", None),
        ("y", "..."),
        ("ab", "a B"),
        ("ab", "a B"),
        (None, "c"),
        ("é", "ÉCole"),
        ("w", long_text[-39:]),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["text_id", "term", "start", "N_Hit"], F.lit("extra"))
    )
    flagged_df = flag_contamination(
        docs_df, benchmark(spark, items, "string"), window=3
    )
    assert rows_of(
        flagged_df, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
    ) == [
        *[(None, 3, 3, [(0, 3)], ["ab"])] * 2,
        *[(doc_id, 0, 0, [], []) for doc_id in (1, 2, 3)],
        (4, 2, 0, [], []),
        (4, 3, 2, [(0, 2)], ["é"]),
        (5, 200_000, 5, [(199_995, 5)], ["w"]),
    ]
    assert set(
        rows_of(flagged_df, *CONFLICTING_COLUMNS, "text_id", "term", "start")
    ) == {(*CONFLICTING_COLUMNS, "extra", "extra", "extra")}


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = benchmark(spark, [(1, "a")])
    assert rows_of(
        flag_contamination(docs_df, items_df.limit(0)), "n_words", "contaminated"
    ) == [(2, False)]
    assert flag_contamination(docs_df.limit(0), items_df).collect() == []


def test_persisted_index_appends_only_new_texts_and_matches_full_rebuild(
    spark, tmp_path
):
    index_dir = tmp_path / "the corpus's index"
    items_df = benchmark(spark, [(1, "b c d"), (2, "x y")])

    def count_postings_by_file():
        return {
            path: pq.read_metadata(path).num_rows
            for path in index_dir.glob("postings/*/*.parquet")
        }

    PhraseIndex.extend(
        str(index_dir),
        documents(spark, [(1, "a b c d"), (2, "x y withdrawn"), (3, None)]),
    )
    initial_counts = count_postings_by_file()
    docs_df = documents(
        spark,
        [(1, "a b c d"), (3, None), (4, "a b c d"), *[(5, "X, y b c")] * 2, (6, "")],
    )
    incremental_df, rebuilt_df = (
        flag_contamination(docs_df, items_df, window=3, index_dir=path)
        for path in (str(index_dir), None)
    )
    assert rows_of(incremental_df) == rows_of(rebuilt_df)
    assert rows_of(incremental_df.where("contaminated"), "doc_id", "n_hit") == [
        (1, 3),
        (4, 3),
        (5, 2),
        (5, 2),
    ]
    assert (
        initial_counts.items() < count_postings_by_file().items()
        and sum(count_postings_by_file().values()) == 4 + 3 + 4
    )

    lengths_df = PhraseIndex.load(spark.newSession(), str(index_dir)).lengths()
    assert rows_of(lengths_df, "n_words") == [
        (3,),
        (4,),
        (4,),
    ] and "Exchange" not in get_physical_plan(lengths_df)


def test_persisted_index_recovers_from_partially_committed_write(spark, tmp_path):
    docs_df = documents(spark, [(n, f"text number {n}") for n in range(40)])
    assert PhraseIndex.extend(str(tmp_path), docs_df.limit(0)).postings.isEmpty()
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        PhraseIndex.extend(str(tmp_path), docs_df)
    for path in sorted(tmp_path.glob("postings/*/*.parquet"))[::2]:
        path.unlink()
    assert 0 < PhraseIndex.load(spark, str(tmp_path)).lengths().count() < 40
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            rows_of(PhraseIndex.extend(str(tmp_path), docs_df).lengths(), "n_words")
            == [(3,)] * 40
        )
