"""Test the generic operators against brute-force results on small random tables."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from queuelight.functions.text import column_name
from queuelight.operators import dedup, graphs, joins, skew, windows
from queuelight.operators.similarity import fuzzy_match_names
from queuelight.operators.windows import Scope
from queuelight.reports.workforce import roll_up_teams
from tests.support import assert_same_rows, configured, make_df, rows_of

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_dedup_orders_by_file_date_then_file_name_then_row_number(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    rows = [
        ("k", "z", early, 9),
        ("k", "a", late, 7),
        ("k", "b", late, 1),
        ("k", "b", late, 2),
    ]
    rows += [(None, "a", early, 1), (None, "a", early, 2)]
    df = make_df(
        spark,
        "id string, source_file string, file_date timestamp_ntz, row_no long",
        rows,
    ).repartition(3)
    columns = ("id", "source_file", "row_no")
    assert rows_of(dedup.keep_latest(df, ["id"]), *columns) == [
        (None, "a", 2),
        ("k", "b", 2),
    ]
    assert rows_of(dedup.keep_first(df, ["id"]), *columns) == [
        (None, "a", 1),
        ("k", "z", 9),
    ]
    assert rows_of(dedup.deduplicate(df), *columns) == [
        (None, "a", 1),
        ("k", "a", 7),
        ("k", "b", 1),
        ("k", "z", 9),
    ]


def test_lookup_keeps_every_match_and_never_matches_missing_keys(spark):
    keys = [None, "", "-", "ana", "ÁNA "]
    df = make_df(spark, "agent string", [(key,) for key in keys])
    lookup_df = make_df(
        spark,
        "login string, id int",
        [(None, 1), ("", 2), ("-", 3), ("ana", 4), ("ana", 5)],
    )
    common_rows = [(None, None), ("", None), ("-", None), ("ana", 4), ("ana", 5)]
    assert rows_of(joins.lookup(df, lookup_df, {"agent": "login"}, ["id"])) == [
        *common_rows,
        ("ÁNA ", None),
    ]
    normalized_join_df = joins.lookup(
        df, lookup_df, {"agent": "login"}, ["id"], tidy_keys=True
    )
    assert rows_of(normalized_join_df) == [*common_rows, ("ÁNA ", 4), ("ÁNA ", 5)]


def test_sharded_join_matches_left_join_even_with_empty_shards(spark):
    left_df = make_df(
        spark,
        "key string, a int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("alone", 4), (None, 5)],
    )
    right_df = make_df(
        spark,
        "key string, b int",
        [("hot", n % 3) for n in range(40)] + [("cold", 1)] + [(None, 0)] * 9,
    )
    with configured(spark, {skew.MAX_GROUP_ROWS_KEY: 2, **NO_BROADCAST_CONF}):
        assert rows_of(joins.join_all_matches(left_df, right_df, ["key"])) == rows_of(
            left_df.join(right_df, "key", "left")
        )


@pytest.mark.parametrize("max_rows", [20, 10_000], ids=["split", "whole"])
def test_window_measures_match_brute_force(spark, max_rows):
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 6 + list("abcdefgh")
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, *range(5)]),
            n,
            rng.choice([None, "x", "y"]),
            rng.choice([None] * 25 + [1, 2, 3, 4]),
        )
        for n in range(400)
    ]
    df = make_df(spark, "key string, at int, id int, tag string, value long", rows)
    with configured(spark, {skew.MAX_GROUP_ROWS_KEY: max_rows, **NO_COALESCE_CONF}):
        result_df = windows.with_window_measures(
            df,
            ["key"],
            ["at", "id"],
            place=windows.position(),
            tag_place=windows.position("tag"),
            tag_filled=windows.count_where(F.col("value").isNotNull(), "tag"),
            total=windows.total(F.col("id")),
            first=windows.first_non_null(F.col("value")),
            before=windows.adjacent_row(Scope.EARLIER, "id"),
            after=windows.adjacent_row(Scope.LATER, "id"),
            high_so_far=windows.running_max(Scope.EARLIER, F.col("value")),
            low_to_come=windows.least(Scope.LATER, F.col("value")),
            low=windows.least(Scope.ALL, F.col("value")),
        )
        actual = result_df.withColumns(
            {"before": F.col("before.id"), "after": F.col("after.id")}
        ).collect()

    def non_null_values(frame):
        return [row[4] for row in frame if row[4] is not None]

    expected = []
    for key in set(keys):
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is None, row[1], row[2]),
        )
        ids = [None, *(row[2] for row in group), None]
        for n, row in enumerate(group):
            same_tag_rows = [other for other in group if other[3] == row[3]]
            ranks_and_totals = (
                n + 1,
                same_tag_rows.index(row) + 1,
                len(non_null_values(same_tag_rows)),
                sum(ids[1:-1]),
            )
            first_lag_lead = (
                next(iter(non_null_values(group)), None),
                ids[n],
                ids[n + 2],
            )
            extremes = (
                max(non_null_values(group[: n + 1]), default=None),
                min(non_null_values(group[n:]), default=None),
            )
            expected.append(
                (
                    *row,
                    *ranks_and_totals,
                    *first_lag_lead,
                    *extremes,
                    min(non_null_values(group), default=None),
                )
            )
    assert_same_rows(actual, expected)


def test_rows_are_numbered_in_order_across_partitions(spark):
    values = random.Random(4).sample(range(10_000), 500)
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = windows.with_global_row_number(
            make_df(spark, "value int", [(v,) for v in values]), [F.desc("value")], "n"
        )
        assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_find_roots_handles_long_chain_star_and_cycles(spark):
    chain = [(n + 1, n) for n in range(70)]
    star = [(n, 100) for n in range(101, 110)]
    cycles = [(200, 200), (300, 301), (301, 302), (302, 300), (303, 302)]
    roots_df = graphs.find_roots(
        make_df(spark, "node int, parent int", chain + star + cycles)
    )
    assert rows_of(roots_df) == [(n, 0, n) for n in range(1, 71)] + [
        (n, 100, 1) for n in range(101, 110)
    ]


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((rng.randrange(100, 220), rng.randrange(100, 220)) for _ in range(80)),
    ]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = graphs.connected_components(
        make_df(spark, "a int, b int", [*edges, (500, 500), (501, None)])
    )
    assert rows_of(components_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_shortest_paths_handle_cycles_and_shortcuts(spark):
    edges = [(n, n + 1) for n in range(11)] + [(2, 6), (9, 7), (4, 4), (0, 1)]
    distances = {edge: 1 for edge in edges}
    for _ in edges:
        for (a, via), length in list(distances.items()):
            for b in (b for start, b in edges if start == via):
                distances[a, b] = min(distances.get((a, b), 99), length + 1)
    paths_df = graphs.shortest_paths(make_df(spark, "source int, target int", edges))
    assert rows_of(paths_df) == sorted(
        (a, b, n) for (a, b), n in distances.items() if a != b
    )


def test_fuzzy_match_finds_all_pairs_at_any_name_length(spark):
    rng = random.Random(6)

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "ñ", "🙂"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    def levenshtein(a, b):
        row = list(range(len(b) + 1))
        for i, char_a in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, char_b in enumerate(b, 1):
                row.append(
                    min(
                        prev_row[j] + 1,
                        row[-1] + 1,
                        prev_row[j - 1] + (char_a != char_b),
                    )
                )
        return row[-1]

    lengths = [0, 1, 2, 3, 5, 8, 30, 62, 63, 64, 65, 66, 67, 130]
    known_names = {"".join(rng.choices("aab ", k=length)) for length in lengths * 2}
    query_names = {
        apply_random_edits(name) for name in sorted(known_names) for _ in range(5)
    }
    expected = [
        (a, b, d)
        for a in query_names
        for b in known_names
        if abs(len(a) - len(b)) <= 2 and (d := levenshtein(a, b)) <= 2
    ]
    input_dfs = (
        make_df(spark, "name string", [(name,) for name in names])
        for names in (query_names, known_names)
    )
    assert rows_of(fuzzy_match_names(*input_dfs, 2)) == sorted(expected)


def test_team_rollup_handles_deep_hierarchy_without_transitive_closure(spark):
    staff_df = spark.range(1, 10_000).selectExpr(
        "string(id) agent_name", "string(id - 1) supervisor", "string(id) login"
    )
    teams_df = roll_up_teams(staff_df, staff_df.selectExpr("login AS agent"))
    assert rows_of(teams_df) == sorted(
        (str(n), 9999 - n, 1, 9999 - n, 9999 - n) for n in range(9999)
    )


def test_team_rollup_matches_bfs_with_branches_cycles_and_shared_logins(spark):
    rng = random.Random(11)
    edges = [(n, rng.randrange(max(n - 9, 0), n)) for n in range(1, 70)] + [
        (40, 3),
        (52, 50),
        (2, 12),
        (5, 5),
    ]
    edges += [(80, 81), (81, 82), (82, 80), (83, 81), (84, 83), (85, 84), (86, 85)]
    logins = {person: f"u{person if person % 13 else 0}" for person, _ in edges}
    rows = [
        (str(person), str(supervisor), logins[person].upper())
        for person, supervisor in edges
    ]
    calls = rng.choices(list(logins.values()), k=300)

    expected = []
    for manager in {supervisor for _, supervisor in edges}:
        levels = [{manager}]
        while next_level := {
            person for person, supervisor in edges if supervisor in levels[-1]
        }.difference(*levels):
            levels.append(next_level)
        if team := set().union(*levels[1:]):
            call_count = sum(
                agent in {logins[person] for person in team} for agent in calls
            )
            expected.append(
                (str(manager), len(team), len(levels[1]), len(levels) - 1, call_count)
            )
    staff_df = make_df(
        spark, "agent_name string, supervisor string, login string", rows
    )
    assert rows_of(
        roll_up_teams(staff_df, make_df(spark, "agent string", zip(calls)))
    ) == sorted(expected)


def test_column_name_normalizes_headers_in_each_style(spark):
    headers_df = make_df(spark, "header string", [(" Año Fiscal ",), ("ID.Llamada",)])
    names_df = headers_df.select(
        *(column_name("header", style) for style in ("snake", "lower", "upper"))
    )
    assert rows_of(names_df) == [
        ("ano_fiscal", "ano fiscal", "ANO FISCAL"),
        ("id.llamada", "id.llamada", "ID.LLAMADA"),
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_deduplicate_wide_is_exact_regardless_of_hash_collisions(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            dedup, "row_hash", lambda columns: F.xxhash64(F.col(columns[0]).isNull())
        )
    unique_rows = [
        ("x", None, 1),
        (None, "x", 2),
        (None, None, 3),
        ("x", "y", 4),
        ("z", "z", None),
    ]
    df = make_df(
        spark,
        "a string, b string, row_no long",
        [*unique_rows, ("x", None, 5), (None, None, 6), ("x", "y", 4)],
    )
    assert_same_rows(dedup.deduplicate_wide(df).collect(), unique_rows)
