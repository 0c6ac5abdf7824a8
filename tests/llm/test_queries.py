"""Tests for the queries and the pipeline on sample tables, edge-case rows and empty tables."""

import math
import os
import random
import subprocess
import sys
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from queuelight.llm import queries, queries_sql
from queuelight.session import side_by_side
from queuelight.workspace import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    extract_article_text,
    lowered,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows_of, get_sample_dir

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
PACKING_SCHEMA = "doc_id bigint, source string, cluster string, piece bigint, doc_offset bigint, n_tokens bigint, bin_id bigint"
EXPECTED_SCHEMAS = {
    queries.main_text_extraction: "page_id bigint, url string, text string, n_chars bigint",
    queries.substring_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.approximate_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.packed_sequences: PACKING_SCHEMA,
    queries.piece_encoding: "doc_id bigint, n_pieces bigint, piece_ids array<int>, round_trip boolean",
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.exact_neighbours: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.jaccard_components: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    corpus_pipeline.run: PACKING_SCHEMA,
}
SQL_STATEMENTS = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.exact_neighbours: queries_sql.EXACT_NEIGHBOURS,
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}
EDGE_CASE_ROWS = {
    "documents": [
        {},
        {"doc_id": 900},
        {"doc_id": 901, "text": ""},
        *[{"doc_id": 902, "text": "la " * 40}] * 2,
    ],
    "labels": [{}, {"doc_id": 1}, *[{"doc_id": 900, "quality": 1, "toxic": 0}] * 2],
    "benchmark": [
        {},
        {"item_id": 900, "text": "?"},
        *({"item_id": n, "text": "Of THE"} for n in (99, 100, None)),
    ],
    "pages": [{}, {"page_id": 900, "html": ""}],
    "embeddings": [
        {"vec_id": 600},
        {"vec_id": 700, "embedding": [float("nan")] * 64},
        {"embedding": [0.5] * 64},
    ],
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def outcomes(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp(request.param)
    for name in TABLES:
        table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)]
        )
        for extra_column in sorted(
            {*CONFLICTING_COLUMNS, "score", "n_words", "held_out"}
            - {*table.schema.names}
        ):
            table = table.append_column(
                extra_column, pa.repeat(extra_column, len(table))
            )
        pq.write_table(
            table if request.param == "odd" else table[:0], data_dir / f"{name}.parquet"
        )

    def run_query(query):
        result = query(spark, str(data_dir))
        return result.dtypes, result.collect()

    with side_by_side(
        spark, [partial(run_query, query) for query in reversed(EXPECTED_SCHEMAS)]
    ) as futures:
        yield request.param, data_dir, dict(
            zip(reversed(EXPECTED_SCHEMAS), futures, strict=True)
        )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_rows(outcomes, query):
    scenario, data_dir, futures = outcomes
    dtypes, rows = futures[query].result()
    assert ", ".join(map(" ".join, dtypes)).startswith(EXPECTED_SCHEMAS[query])
    assert bool(rows) == (scenario == "odd")
    if query in SQL_STATEMENTS:
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'"
                )
            assert_same_rows(rows, connection.execute(SQL_STATEMENTS[query]).fetchall())


def get_input_and_output(outcomes, table_name, query):
    _, data_dir, futures = outcomes
    return (
        pq.read_table(data_dir / f"{table_name}.parquet").to_pylist(),
        futures[query].result()[1],
    )


def is_in_fold(doc_id, fold, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_main_text_extraction_returns_article_text(outcomes):
    pages, rows = get_input_and_output(outcomes, "pages", queries.main_text_extraction)
    texts = [extract_article_text(page["html"]) for page in pages]
    assert_same_rows(
        rows,
        [
            (p["page_id"], p["url"], text, len(text))
            for p, text in zip(pages, texts, strict=True)
        ],
    )


def test_language_model_counts_exclude_held_out_fold(outcomes):
    docs, rows = get_input_and_output(
        outcomes, "documents", queries.language_model_scores
    )
    tokenized = [
        (
            doc["doc_id"],
            is_in_fold(doc["doc_id"], 2, 7),
            [*split_words(lowered(doc["text"])), None],
        )
        for doc in docs
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            *doc,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            sum(math.log10((counts[t] + 1) / denominator) for t in tokens),
        )
        for *doc, tokens in tokenized
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) >= 0


def test_approximate_neighbours_have_exact_scores_and_90_percent_recall(outcomes):
    input_rows, rows = get_input_and_output(
        outcomes, "embeddings", queries.approximate_neighbours
    )
    vectors = {
        row["vec_id"]: np.array(row["embedding"], float)
        for row in input_rows
        if row["vec_id"] is not None
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if np.isfinite(vector).all()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    true_positives = 0
    for query_id in query_ids:
        scores = {
            vec_id: float(vector @ vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        exact_ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        actual = [row for row in rows if row.query_id == query_id]
        ranked = enumerate(
            sorted((row.vec_id for row in actual), key=exact_ranking.index), 1
        )
        assert_same_rows(
            actual,
            [(query_id, rank, vec_id, scores[vec_id]) for rank, vec_id in ranked],
        )
        true_positives += sum(row.vec_id in exact_ranking[:20] for row in actual)
    assert true_positives >= 0.9 * len(rows) and len(rows) == 20 * len(query_ids)


def test_piece_ids_match_sentencepiece(outcomes):
    docs, rows = get_input_and_output(outcomes, "documents", queries.piece_encoding)
    tokenizer = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    encoded = [
        None if doc["text"] is None else tokenizer.encode(doc["text"]) for doc in docs
    ]
    assert_same_rows(
        rows,
        [
            (doc["doc_id"], len(ids or []), ids, True)
            for doc, ids in zip(docs, encoded, strict=True)
        ],
    )


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.toxicity_scores, "toxic", (2, 4)),
        (queries.quality_scores, "quality", (0, 5)),
    ],
    ids=["toxicity", "quality"],
)
def test_scores_are_independent_of_held_out_labels_and_non_text_columns(
    spark, outcomes, tmp_path, query, label, fold
):
    docs, rows = get_input_and_output(outcomes, "documents", query)
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc["doc_id"], is_in_fold(doc["doc_id"], *fold)) for doc in docs],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )

    _, data_dir, _ = outcomes
    labels = pq.read_table(data_dir / "labels.parquet", columns=["doc_id", label])
    flipped = [
        r | {label: int(not r[label])} if is_in_fold(r["doc_id"], *fold) else r
        for r in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    texts = pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    rerun_rows = query(spark, str(tmp_path)).collect()
    assert sorted(row.score for row in rerun_rows) == pytest.approx(
        sorted(row.score for row in rows), rel=1e-4
    )


def test_workers_do_not_need_package_on_python_path(tmp_path):
    script = f"""if True:
        import sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        from pyspark.sql import functions as F
        from queuelight.llm import learned_search, maxent, negatives, periodic, pivot_search, repeats, toxicity
        from queuelight.session import build_session

        spark = build_session(options={{"spark.master": "local[4]", "spark.sql.shuffle.partitions": "2"}})
        rows = spark.range(9).selectExpr("id", "id", "repeat('a b ', id)", "array(id / 9)", "id % 2")
        rows = rows.toDF("doc_id", "vec_id", "text", "embedding", "label")
        assert maxent.score_texts(rows, F.lit(True), phases=1).count() == 9
        assert periodic.collapse_runs(rows).where("n_dropped > 0").count() == 3
        assert rows.where(toxicity.fit_toxicity(rows, rows).score() >= 0).count() == 9
        assert repeats.remove_repeats(rows, 14).where("n_removed > 0").count() == 2
        assert negatives.mine_hard_negatives(rows, F.lit(True)).count()
        assert pivot_search.PivotIndex.build(rows).search(rows, 1).count() == 9
        assert learned_search.LearnedIndex.build(rows, cell_rows=2).search(rows, 1).count() == 8
    """
    env_without_pythonpath = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    process = subprocess.run(
        command,
        cwd=tmp_path,
        env=env_without_pythonpath,
        capture_output=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr.decode()[-3000:]


def test_pipeline_stages_handle_edge_case_rows_and_long_text(spark):
    data_dir = get_sample_dir("sf0.001")
    rng = random.Random(3)
    long_text, short_text = (
        " ".join(prose(rng, num_words)) for num_words in (100_000, 60)
    )
    rows = [
        {"doc_id": 1},
        {"doc_id": 2, "text": ""},
        {"text": "no id"},
        {"doc_id": 3, "text": long_text},
    ]
    rows += [{"doc_id": 4, "text": short_text, "source": "s"}] * 2
    table = pa.Table.from_pylist(rows, pq.read_schema(f"{data_dir}/documents.parquet"))
    docs = with_conflicting_columns(spark.createDataFrame(table))
    with side_by_side(
        spark,
        [
            partial(transform, spark, docs, data_dir)
            for _, transform in corpus_pipeline.STAGES
        ],
    ) as futures:
        *filtered_dfs, deduped_df, substring_deduped_df, packed_df = (
            future.result() for future in futures
        )

    for result in (*filtered_dfs, deduped_df, substring_deduped_df):
        assert result.dtypes == docs.dtypes and set(
            rows_of(result, *CONFLICTING_COLUMNS)
        ) <= {tuple(CONFLICTING_COLUMNS)}
    models = queries.train_quality_model(spark, data_dir), queries.train_toxicity_model(
        spark, data_dir
    )
    for filtered_df, model, keep_positive in zip(
        filtered_dfs, models, (True, False), strict=True
    ):
        mask = (
            model.probabilities(table["text"].combine_chunks()) >= 0.3
        ) == keep_positive
        assert mask[0] == mask[1] and mask[-1] == mask[-2]
        assert_same_rows(
            rows_of(filtered_df, *table.schema.names),
            map(dict.values, table.filter(mask).to_pylist()),
        )
    unchanged = [(None, "no id"), (1, None), (2, ""), (3, long_text)]
    assert rows_of(deduped_df, "doc_id", "text") == [*unchanged, (4, short_text)]
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in [*unchanged, (4, ""), (4, "")]
    ]
    assert rows_of(substring_deduped_df, "doc_id", "text", "n_chars") == expected
    assert rows_of(packed_df.groupBy("doc_id").sum("n_tokens")) == [
        (None, 3),
        (1, 1),
        (2, 1),
        (3, 100_001),
        (4, 122),
    ]
    assert len(set(rows_of(packed_df.filter("doc_id = 4"), "bin_id"))) == 2


def test_each_pipeline_stage_removes_its_injected_defects(spark):
    data_dir = get_sample_dir("sf0.01")
    rng = random.Random(1)
    table = pq.read_table(f"{data_dir}/documents.parquet")
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }

    def generate_words(toxic, num_words):
        """Build a word list from 4-grams of high-quality English documents with the given toxicity label."""
        matching_ids = [
            doc_id
            for doc_id, row in labels.items()
            if (row["quality"], row["toxic"]) == (1, toxic)
        ]
        sources = [
            doc["text"]
            for doc in table.to_pylist()
            if doc["doc_id"] in matching_ids and doc["lang"] == "en"
        ]
        pool = split_words(" ".join(sources))
        return [
            word
            for start in rng.sample(range(len(pool) - 4), num_words // 4)
            for word in pool[start : start + 4]
        ]

    clean = [generate_words(0, 300) for _ in range(4)]
    passage = generate_words(0, 60)
    texts = [clean[0], clean[1], clean[2] + passage, passage + clean[3]]
    texts += [
        [word.upper() + "!!" for word in generate_words(0, 300)],
        generate_words(1, 600),
        clean[1],
        clean[1][:-5],
    ]
    rows = [
        {"doc_id": n, "text": " ".join(text), "lang": "en", "source": f"s{n}"}
        for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, table.schema))
    rows_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == table.schema.names
        docs = stage(transform(spark, docs, data_dir))
        rows_by_stage[name] = docs.orderBy("doc_id").collect()

    expected_ids = [[0, 1, 2, 3, 5, 6, 7], [0, 1, 2, 3, 6, 7], *[[0, 1, 2, 3]] * 3]
    assert [
        [row.doc_id for row in rows] for rows in rows_by_stage.values()
    ] == expected_ids
    assert [(row.text, row.n_chars) for row in rows_by_stage["substring_dedup"]] == [
        (t, len(t)) for t in map(" ".join, clean)
    ]
    assert sorted(row.bin_tokens for row in rows_by_stage["packing"]) == [
        301,
        903,
        903,
        903,
    ]


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(2)
    words = prose(rng, 100)
    texts = [words, [*words[:-1], "other"], prose(rng, 100), [], []]
    rows = [
        {"doc_id": n, "text": " ".join(text), "source": f"s{n}"}
        for n, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    bins = {
        row.doc_id: row.bin_id
        for row in queries.packed_sequences(spark, str(tmp_path)).collect()
    }
    assert bins[0] != bins[1] and bins[3] != bins[4]
    assert len(bins) == 5 and len(set(bins.values())) == 2
