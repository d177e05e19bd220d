"""Check joins, graph traversals and filters against brute-force results."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from shipstop.operators import edit_distance, joins
from shipstop.operators.bloom import BloomFilter
from shipstop.operators.chains import follow_chains
from shipstop.operators.components import connected_components
from shipstop.operators.intervals import join_windows
from shipstop.operators.salting import add_salt, find_hot_keys
from tests.support import assert_rows, make_df, rows


def levenshtein(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, a in enumerate(source, start=1):
        current = [row]
        for col, b in enumerate(target):
            substitution_cost = previous[col] + (a != b)
            deletion_cost = previous[col + 1] + 1
            current.append(min(substitution_cost, deletion_cost, current[-1] + 1))
        previous = current
    return previous[-1]


def test_null_keys_never_match_and_existence_joins_do_not_fan_out(spark):
    left = make_df(
        spark, "key string, n bigint", [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    )
    right = make_df(spark, "key string, m bigint", [("a", 7), ("a", 8), (None, 9)])

    assert_rows(joins.semi_join(left, right, ["key"]), [("a", 1)] * 2)
    assert_rows(joins.anti_join(left, right, ["key"]), [("b", 2), (None, 3)])
    assert_rows(
        joins.flag_matches(left, right, ["key"], "found"),
        [("a", 1, True)] * 2 + [("b", 2, False), (None, 3, False)],
    )
    assert_rows(
        joins.ChildJoin(left, right, "key").left(),
        [("a", 1, 7), ("a", 1, 8)] * 2 + [("b", 2, None), (None, 3, None)],
    )


def test_salting_distributes_duplicates_independently_of_row_order(
    spark, force_salting
):
    values = (
        [(1, "a", None)] * 300
        + [(1, None, "a")] * 300
        + [(n, "b", "c") for n in range(50)]
    )

    def make_salted_df(records):
        df = make_df(spark, "key bigint, one string, other string", records).coalesce(1)
        salted, *_ = add_salt(df, df, ["key"], find_hot_keys(df, ["key"]), "piece")
        return salted

    first_attempt = rows(make_salted_df(values))
    assert max(Counter(first_attempt).values()) < 30
    assert_rows(make_salted_df(Random(3).sample(values, len(values))), first_attempt)


@pytest.mark.parametrize("direct_partners", [0, 10, 1000])
@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_join_matches_brute_force_levenshtein(
    spark, monkeypatch, direct_partners, max_distance
):
    monkeypatch.setattr(edit_distance, "DIRECT_PARTNERS", direct_partners)
    rng, alphabet = Random(7), "ab é\U0001f381"

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    base_strings = [
        "".join(rng.choices(alphabet, k=size))
        for size in (0, 2, 5, 9, 31, 32, 33, 34, 90)
    ]
    sizes = {"large": 12, "small": 1}
    probes, targets = (
        sorted(
            {
                (group, apply_random_edits(base))
                for group, size in sizes.items()
                for base in base_strings * size
            }
        )
        for _ in range(2)
    )
    expected = [
        (group, probe, target, distance)
        for group, probe in probes
        for target_group, target in targets
        if target_group == group and abs(len(probe) - len(target)) <= max_distance
        if (distance := levenshtein(probe, target)) <= max_distance
    ]
    actual = edit_distance.fuzzy_join(
        make_df(spark, "grp string, probe string", probes),
        make_df(spark, "grp string, target string", targets),
        ["grp"],
        max_distance,
    )
    assert len(expected) > 100
    assert_rows(actual, expected)


def test_connected_components_of_path_star_and_ring_graphs(spark):
    nodes = Random(11).sample(range(10_000), 700)
    path = nodes[:400]
    star = nodes[400:650]
    ring = nodes[650:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise(ring + ring[:2]),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, ring)
        for node in sorted(component)[1:]
    ]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_follow_chains_resolves_long_chains_and_leaves_cycles_unresolved(spark):
    chain = [
        (node, node - 1, "root" if node == 1 else None, 1) for node in range(1, 301)
    ]
    cyclic_edges = [(400, 400), (401, 402), (402, 403), (403, 401), (404, 403)]
    edges = make_df(
        spark,
        "node bigint, reached bigint, ending string, depth bigint",
        chain + [(*edge, None, 1) for edge in cyclic_edges],
    )
    paths = follow_chains(edges, ["depth"])
    assert_rows(
        paths.where("ending IS NOT NULL"), [(n, 0, "root", n) for n in range(1, 301)]
    )
    assert_rows(
        paths.where("ending IS NULL").select("node"), [(n,) for n in range(400, 405)]
    )


def test_join_windows_matches_exactly_the_containing_windows(spark):
    rng = Random(13)

    def generate_intervals(count, lengths):
        starts = [
            date(2020, 11, 1) + timedelta(rng.randrange(150)) for _ in range(count)
        ]
        return [(start, start + timedelta(rng.choice(lengths))) for start in starts]

    intervals = generate_intervals(100, [0, 1, 40])
    windows = generate_intervals(20, [-3, 0, 6, 100]) + [(date.min, date.max)]
    actual = join_windows(
        make_df(spark, "a date, b date", intervals),
        F.col("a"),
        F.col("b"),
        make_df(spark, "window_start date, window_end date", windows),
    )
    assert_rows(
        actual,
        [(a, b, s, e) for a, b in intervals for s, e in windows if s <= a and b <= e],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(120_000).select(F.col("id").cast("string").alias("key"), "id")
    bloom = BloomFilter.build(keys.where("id < 20000"), ["key"])
    candidates = bloom.passing(keys, ["key"])

    assert candidates.where("id < 20000").count() == 20_000
    assert candidates.where("id >= 20000").count() < 1_000
    assert bloom.words.count() <= 5_001
