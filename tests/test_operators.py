"""Test distributed operators against plain Python on skewed data (one key has >= 1/3 of rows)."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, permutations
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, desc, floor

from tests.support import assert_rows_equal, at, create_df, rows
from tillstream.functions.times import MINUTE
from tillstream.operators import itemsets
from tillstream.operators.graph import connected_components, page_rank
from tillstream.operators.itemsets import Baskets
from tillstream.operators.joins import LookupTable, BloomFilter
from tillstream.operators.overlap import generate_candidate_pairs, overlaps
from tillstream.operators.quantiles import lower_median
from tillstream.operators.ranking import global_rank
from tillstream.operators.spacing import throttle_events
from tillstream.operators.substrings import TermSet
from tillstream.operators.timeline import Timeline
from tillstream.session import session_settings

KEYS = ["hot", "hot", "hot", "a", "b", "", None]


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def make_bucketed_timeline(backwards: bool) -> Timeline:
    return Timeline(["key"], ["at"], floor(col("at") / 10), backwards)


def running(aggregate):
    def step(acc, value):
        non_null = [x for x in (acc, value) if x is not None]
        return aggregate(non_null) if non_null else None

    return lambda values: list(accumulate(values, step))


SCANS = {
    "previous": lambda values: [None, *values[:-1]],
    "last_known": running(lambda non_null: non_null[-1]),
    "running_sum": running(sum),
    "running_max": running(max),
    "max_before": lambda values: [None, *running(max)(values)[:-1]],
}


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("scan", SCANS)
def test_bucketed_scans_match_sequential_scan_per_key(spark, dice, scan, backwards):
    times = sorted(dice.sample(range(-300, 300), 250), reverse=backwards)
    data = [
        (dice.choice(KEYS), n, dice.choice([None, None, dice.randint(-9, 9)]))
        for n in times
    ]
    expected = []
    for key in set(KEYS):
        group = [row for row in data if row[0] == key]
        expected += [
            (*row, out)
            for row, out in zip(group, SCANS[scan]([row[2] for row in group]))
        ]
    input_df = create_df(spark, "key string, at int, value bigint", data)
    assert_rows_equal(
        getattr(make_bucketed_timeline(backwards), scan)(input_df, out=col("value")),
        expected,
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_finds_the_nearest_version(spark, dice, strict, backwards):
    probes = [(dice.choice(KEYS), dice.randrange(90)) for _ in range(150)]
    versions = [
        (dice.choice(KEYS), dice.randrange(10, 80, 3), number) for number in range(40)
    ]
    sign = -1 if backwards else 1

    def find_nearest_version(key, probe_time):
        candidates = [
            (version_time, number)
            for version_key, version_time, number in versions
            if version_key == key and sign * (probe_time - version_time) >= strict
        ]
        return (min if backwards else max)(candidates, default=(None, None))[1]

    joined_df = make_bucketed_timeline(backwards).asof_join(
        create_df(spark, "key string, at int", probes),
        create_df(spark, "key string, at int, number int", versions),
        ["number"],
        tiebreak=["number"],
        strict=strict,
    )
    assert_rows_equal(
        joined_df, [(*probe, find_nearest_version(*probe)) for probe in probes]
    )


def test_throttle_events_enforces_minimum_gap_across_time_buckets(spark, dice):
    seconds_by_key = {
        "busy": list(accumulate(dice.choices([0, 1, 20, 40, 59], k=900))),
        "quiet": list(accumulate(dice.choices([30, 59, 60, 61, 5_000], k=90))),
    }
    expected = []
    for key, seconds in seconds_by_key.items():
        emitted = seconds[:1]
        for second in seconds:
            if second - emitted[-1] >= 60:
                emitted.append(second)
        expected += [(key, at(second)) for second in emitted]
    events = [
        (key, at(second))
        for key, seconds in seconds_by_key.items()
        for second in seconds
    ]
    input_df = create_df(spark, "key string, time timestamp", events)
    assert_rows_equal(throttle_events(input_df, ["key"], "time", MINUTE), expected)


@pytest.mark.parametrize("max_shipped_chars", [10**6, 0])
def test_both_term_matching_strategies_find_every_substring(
    spark, dice, max_shipped_chars
):
    def random_text(length: int) -> str:
        return "".join(dice.choices("aaabж\U0001f6d2.%\n", k=length))

    texts = [random_text(dice.randrange(70)) for _ in range(60)] + [
        None,
        "",
        "a" * 50,
        "a" * 50,
    ]
    substrings = {
        text[dice.randrange(9) :][: dice.randint(1, 45)] for text in texts[:40]
    }
    terms = (
        substrings | {random_text(n) for n in range(1, 40)} | {"a" * 40, "a" * 40 + "b"}
    ) - {""}
    term_set = TermSet(create_df(spark, "term string", zip(terms)), max_shipped_chars)
    assert term_set.is_shipped == (max_shipped_chars > 0)
    assert_rows_equal(
        term_set.with_hits(create_df(spark, "text string", zip(texts)), col("text")),
        [
            (text, sorted(term for term in terms if term in (text or "")))
            for text in texts
        ],
    )


def test_distributed_term_set_joins_only_candidate_rows(spark):
    # Every text contains the term's eight-character prefix, but only one contains the full term.
    texts = [(f"hunting boot {n}",) for n in range(200)] + [("a hunting bow",)]
    term_set = TermSet(
        create_df(spark, "term string", [("hunting bow",)]), max_shipped_chars=0
    )
    keep = BloomFilter.keep
    join_to = LookupTable.join_to
    with (
        patch.object(
            BloomFilter, "keep", autospec=True, side_effect=keep
        ) as filter_spy,
        patch.object(
            LookupTable, "join_to", autospec=True, side_effect=join_to
        ) as join_spy,
    ):
        result_df = term_set.with_any_hit(
            create_df(spark, "text string", texts), col("text"), "hit"
        )
    candidate_prefixes = keep(*filter_spy.call_args_list[-2].args)
    join_input_df = join_spy.call_args.args[1]
    assert (candidate_prefixes.distinct().count(), join_input_df.count()) == (1, 1)
    assert_rows_equal(result_df, [(text, "bow" in text) for (text,) in texts])


@pytest.mark.parametrize(("shipped", "broadcast"), [(0, "10m"), (10, "-1")])
@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            None,
            None,
            "",
            "ab",
            "ab",
            "b",
            "\u0100\u6100",
            "x\0",
            *["ab" + "\U0001f6d2" * 20] * 2,
        ],
    ],
)
def test_distributed_term_set_keeps_null_empty_and_duplicate_rows(
    spark, texts, shipped, broadcast
):
    terms = ["\0", "a", "ab", "ab", "\U0001f6d2" * 20, "\U0001f6d2" * 21]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        term_set = TermSet(
            create_df(spark, "term string", zip(terms)), max_shipped_chars=shipped
        )
        assert not term_set.is_shipped
        assert_rows_equal(
            term_set.with_hits(
                create_df(spark, "text string", zip(texts)), col("text")
            ),
            [
                (text, sorted({term for term in terms if term in (text or "")}))
                for text in texts
            ],
        )


def test_overlaps_of_short_and_long_sets(spark, dice):
    def make_token_sets(count: int) -> list[tuple]:
        return [
            (n, sorted(dice.sample("abcdefghij", dice.randrange(8))))
            for n in range(count)
        ]

    left = make_token_sets(25)
    right = make_token_sets(30)
    weighted = [
        (n, tokens, [ord(token) / 8 for token in tokens]) for n, tokens in right
    ]
    intersections = [(i, j, set(a) & set(b)) for i, a in left for j, b in right]
    result_df = overlaps(
        create_df(spark, "i int, tokens array<string>", left),
        create_df(
            spark, "j int, tokens array<string>, weights array<double>", weighted
        ),
        short_set=4,
    )
    expected = [
        (i, j, len(shared), sum(map(ord, shared)) / 8) for i, j, shared in intersections
    ]
    assert_rows_equal(result_df, [row for row in expected if row[2] >= 2])


@pytest.mark.parametrize("count", [100, 400])
def test_token_shared_by_all_long_sets_adds_no_candidate_pairs(spark, count):
    queries = [(n, ["all", f"own{n}"]) for n in range(count)]
    texts = [
        (n, sorted([*tokens, *(f"{n}-{i}" for i in range(15))]))
        for n, tokens in queries
    ]
    left_df = create_df(spark, "i int, tokens array<string>", queries)
    assert (
        generate_candidate_pairs(
            left_df, create_df(spark, "j int, tokens array<string>", texts)
        ).count()
        == count
    )


@pytest.fixture
def contents(dice) -> list[list[str]]:
    items = [f"p{n}" for n in range(22)] + ["я\U0001f6d2", "я！"]
    sizes = [1, 2, 3, 4] * 10 + [12, 15, 20]
    return [sorted({"hot", *dice.sample(items, size)}) for size in sizes]


def make_baskets(spark, contents: list[list[str]], small_basket: int) -> Baskets:
    basket_items = [
        (str(n), item) for n, items in enumerate(contents) for item in items
    ]
    return Baskets(
        create_df(spark, "basket string, item string", basket_items), small_basket, 20
    )


@pytest.mark.parametrize("small_basket", [100, 4])
def test_top_cooccurring_items_are_exact_for_any_basket_size(
    spark, contents, small_basket
):
    pair_counts = Counter(pair for items in contents for pair in permutations(items, 2))
    sorted_pairs = sorted(
        (a, -count, b) for (a, b), count in pair_counts.items() if count >= 2
    )
    expected = [
        (item, other_item, -count, rank)
        for item, group in groupby(sorted_pairs, key=lambda entry: entry[0])
        for rank, (_, count, other_item) in zip((1, 2, 3), group)
    ]
    assert_rows_equal(
        make_baskets(spark, contents, small_basket).partners(2, 3), expected
    )


@pytest.mark.parametrize("small_basket", [100, 4])
def test_frequent_itemsets_are_exact_for_any_basket_size(
    spark, contents, small_basket, monkeypatch
):
    monkeypatch.setattr(itemsets, "BASKETS_PER_LIST", small_basket)
    counts = Counter(
        subset
        for items in contents
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 3]
    assert any(len(subset) == 4 for subset, _ in expected)
    assert_rows_equal(
        make_baskets(spark, contents, small_basket).frequent_sets(3, 4), expected
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark, dice):
    chain = dice.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, n) for n in range(1_001, 1_200)),
        (-1, -2),
        (-2, -1),
    ]
    members = defaultdict(set)
    labels = connected_components(create_df(spark, "source int, target int", edges))
    for node, component in rows(labels):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(range(1_000, 1_200)),
    ]


def test_page_rank_matches_reference_power_iteration(spark, dice):
    weights = Counter(
        (dice.randrange(8), dice.choice([0, dice.randrange(12)])) for _ in range(60)
    )
    nodes = {node for edge in weights for node in edge}
    out_degrees = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes - set(out_degrees))
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_degrees[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranked_df = page_rank(
        create_df(spark, "source int, target int, weight int", edges), steps=7
    )
    assert_rows_equal(ranked_df, scores.items())


def test_lower_median_is_exact(spark, dice):
    groups = {
        "large": [dice.gauss(0, 1) for _ in range(30_000)],
        "tied": [float(dice.randrange(3)) for _ in range(5_000)],
        "even": [4.0, 1.0, 3.0, 2.0],
        "single": [7.0],
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    input_df = create_df(spark, "key string, value double", data).repartition(5)
    expected = [(key, statistics.median_low(values)) for key, values in groups.items()]
    assert_rows_equal(lower_median(input_df, ["key"], col("value"), "median"), expected)


def test_global_rank_numbers_rows_across_partitions(spark, dice):
    values = dice.sample(range(10_000), 2_000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = global_rank(
            create_df(spark, "value int", zip(values)), [desc("value")]
        )
    assert_rows_equal(ranked_df, zip(sorted(values, reverse=True), range(1, 2_001)))
