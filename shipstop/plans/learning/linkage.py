"""Link warehouse lines with a corrupted order number or item code to their most likely shop line.

There are no labelled matches, so training is self-supervised. Typos are injected into copies of
some exactly matching lines, which then go through the same candidate search as the corrupted
lines. The true match of these synthetic lines (``is_drill``) is known, so they provide labels for
a logistic regression. Synthetic and real lines never contribute to each other's features.

Keys are compared in normalized form, as ``number`` and ``code``. A candidate must be similar to
its line on both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    ltrim,
    overlay,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shipstop.functions.columns import or_zero
from shipstop.functions.keys import clean_key
from shipstop.operators.bloom import bloom_prefilter
from shipstop.operators.edit_distance import (
    fuzzy_join,
    fuzzy_join_by_signature,
    prefilter_targets,
)
from shipstop.operators.joins import (
    flag_matches,
    semi_join,
    lookup,
    union_by_name,
    union_with_labels,
)
from shipstop.operators.logistic import fit_logistic, predict_log_odds
from shipstop.plans.lines import JOIN_KEY, line_keys, with_order_no, shop_lines
from shipstop.sources.tables import Tables
from shipstop.storage import materialize, materialize_and_count

# Typo rates for synthetic lines: the fraction of orders with a mistyped number, and the
# probability of each of up to two typos in a code.
NUMBER_TYPO_SHARE = 0.1
CODE_TYPO_PROBABILITY = 0.3

# An unknown number often belongs to an order that is not in the shop at all. The true order is
# withheld for this fraction of synthetic lines, so the model learns to reject coincidental matches.
WITHHELD_SHARE = 0.1

# Rarity is a negative log probability. Above this cap, a larger basket adds no more confidence.
DECISIVE_RARITY = 30.0
# Rarity penalty: each edit to a code makes a coincidental match about ten times as likely.
RARITY_PER_EDIT = 2.3

FEATURES = ("code_change", "number_changed", "basket_share", "basket_rarity")

_LINE_KEY = ["sales_order_no", "item_code"]
_BASKET_KEY = ["is_drill", "number"]
_CANDIDATE_KEY = [*_LINE_KEY, "is_drill", "increment_id", "sku"]


@dataclass(frozen=True)
class SearchConfig:
    """Edit distance limits for the candidate search, and the training sample size.

    An adjacent transposition in an order number is always allowed. Whole orders are sampled for
    the synthetic data, about ``drill_lines`` lines in total, which is plenty to fit five weights.
    That limit applies only to training: every corrupted line is processed, and its features do not
    depend on the limit.
    """

    code_edits: int = 2
    number_edits: int = 1
    drill_lines: int = 20_000


DEFAULT_SEARCH_CONFIG = SearchConfig()


def find_candidates(
    report: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> tuple[DataFrame, DataFrame]:
    """Return unmatched warehouse keys, and candidates with features for them and synthetic lines.

    Each line is first searched for in its own order, falling back to orders with a similar number.
    The shop keys are materialized once, and each search shuffles only the keys it may need.
    """
    keys, shop_key_count = materialize_and_count(
        _union_distinct_keys(report, orders, items), col("is_exact")
    )
    shop_keys = keys.where("is_exact").select(*JOIN_KEY, "number", "code")
    rarity = log(shop_key_count / count("*")).alias("rarity")
    code_rarities = materialize(shop_keys.groupBy("code").agg(rarity))
    lines = materialize(
        _with_synthetic_lines(keys.where("open_rows > 0"), config.drill_lines)
    )
    shop_keys = shop_keys.withColumnRenamed("order_no", "increment_id")

    probe_lines = lines.where("is_drill OR NOT is_exact").select(
        *_LINE_KEY, "is_drill", "number", "code"
    )
    probe_lines = materialize(probe_lines)
    is_withheld = col("is_drill") & (
        _chance("withheld", "sales_order_no") < WITHHELD_SHARE
    )
    same_order_candidates = materialize(
        _match_similar_codes(probe_lines.where(~is_withheld), shop_keys, config)
    )
    basket_lines = bloom_prefilter(lines, probe_lines, _BASKET_KEY)
    basket_sizes = basket_lines.groupBy(_BASKET_KEY).agg(count("*").alias("basket"))
    unmatched_lines = materialize(
        lookup(
            probe_lines.join(same_order_candidates, _LINE_KEY, "left_anti"),
            basket_sizes,
            _BASKET_KEY,
        )
    )
    candidates = union_by_name(
        [
            same_order_candidates,
            _find_cross_order_candidates(
                unmatched_lines, shop_keys, code_rarities, config
            ),
        ]
    )
    candidate_features = candidates.select(*_CANDIDATE_KEY, *FEATURES).fillna(
        0, FEATURES
    )
    return lines.where("NOT is_exact"), candidate_features


def link_lines(
    report: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return the best candidate for each non-null warehouse key with no exact match in the shop.

    If there is no candidate, ``increment_id`` and ``sku`` are null and ``match_probability`` is 0.
    The probability accounts for competing candidates and for the case where none is correct.
    """
    unmatched_lines, candidates = find_candidates(report, orders, items, config)
    is_true_match = expr("sales_order_no = increment_id AND item_code = sku")
    training_data = candidates.where("is_drill").withColumn("is_right", is_true_match)
    weights = fit_logistic(training_data, FEATURES, "is_right")

    scored = candidates.where(~col("is_drill")).withColumn(
        "odds", exp(predict_log_odds(weights))
    )
    best_matches = scored.groupBy(_LINE_KEY).agg(
        F.min(struct(-col("odds"), "increment_id", "sku")).alias("best"),
        (F.max("odds") / (1 + F.sum("odds"))).alias("probability"),
    )
    return unmatched_lines.join(best_matches, _LINE_KEY, "left").select(
        *_LINE_KEY,
        "open_rows",
        "best.increment_id",
        "best.sku",
        F.round(or_zero("probability"), 4).alias("match_probability"),
    )


def learned_line_linkage(
    spark: SparkSession, data_dir: str, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Link warehouse lines with corrupted keys to their most likely shop lines, with a probability."""
    tables = Tables(spark, data_dir)
    return link_lines(tables.report, tables.orders, tables.items, search)


def _with_clean_key(keys: DataFrame) -> DataFrame:
    # Strip leading zeros from non-numeric keys too, since a typo may put a letter among the digits.
    def normalize_key(name: str) -> Column:
        return ltrim(clean_key(col(name)), lit("0"))

    return keys.withColumns(
        {"number": normalize_key("order_no"), "code": normalize_key("sku")}
    )


def _union_distinct_keys(
    report: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the distinct keys of both sides with ``open_rows``; ``is_exact`` flags shop keys."""
    shop_keys = shop_lines(with_order_no(orders), items).select(JOIN_KEY)
    all_keys = union_with_labels(
        {False: line_keys(report), True: shop_keys}, "in_shop"
    ).dropna()
    distinct_keys = all_keys.groupBy(JOIN_KEY).agg(
        count_if(~col("in_shop")).alias("open_rows"),
        bool_or("in_shop").alias("is_exact"),
    )
    return _with_clean_key(distinct_keys)


def _with_synthetic_lines(lines: DataFrame, sample_size: int) -> DataFrame:
    """Union the warehouse lines with a sample of exact matches with injected typos."""
    exact_count = lines.where("is_exact").count()
    is_sampled = _chance("drill", "order_no") * exact_count < sample_size
    synthetic_lines = _add_synthetic_typos(lines.where(col("is_exact") & is_sampled))
    all_lines = union_with_labels({False: lines, True: synthetic_lines}, "is_drill")
    return all_lines.withColumnsRenamed(dict(zip(JOIN_KEY, _LINE_KEY)))


def _match_similar_codes(
    lines: DataFrame, shop_keys: DataFrame, config: SearchConfig
) -> DataFrame:
    """Join shop keys with the same ``number`` and a similar code, adding normalized edit distance."""
    matches = fuzzy_join(
        lines.withColumnRenamed("code", "probe"),
        shop_keys.withColumnRenamed("code", "target"),
        ["number"],
        config.code_edits,
    )
    normalized_distance = col("distance") / greatest(
        length("probe"), length("target"), lit(1)
    )
    return matches.where(normalized_distance < 1).withColumn(
        "code_change", normalized_distance
    )


def _match_similar_numbers(
    unmatched_lines: DataFrame, shop_keys: DataFrame, max_edits: int
) -> DataFrame:
    """Pair each line's number (``probe``) with similar but not identical shop numbers (``target``)."""
    probes = materialize(
        unmatched_lines.select(col("number").alias("probe")).distinct()
    )
    targets = materialize(shop_keys.select(col("number").alias("target")).distinct())
    edit_matches = fuzzy_join_by_signature(probes, targets, [], max_edits).drop(
        "distance"
    )
    positions = probes.withColumn(
        "place", expr("explode(sequence(1, greatest(length(probe), 1)))")
    )
    transpose_expr = (
        "overlay(probe PLACING reverse(substr(probe, place, 2)) FROM place) AS target"
    )
    transpositions = positions.selectExpr("probe", transpose_expr)
    transposition_matches = semi_join(
        transpositions, bloom_prefilter(targets, transpositions, ["target"]), ["target"]
    )
    return (
        union_by_name([edit_matches, transposition_matches])
        .where("probe != target")
        .distinct()
    )


def _find_cross_order_candidates(
    unmatched_lines: DataFrame,
    shop_keys: DataFrame,
    code_rarities: DataFrame,
    config: SearchConfig,
) -> DataFrame:
    """Find candidates in other orders with a similar number and an identical or similar code.

    Order numbers are dense, so a similar number is weak evidence. The features use basket overlap
    instead: the fraction of the warehouse order's products found in the shop order, and their
    rarity. An inexact code match counts only if the shop never sold the warehouse code, which
    means the code must be corrupted.
    """
    unmatched_codes = unmatched_lines.select(col("code").alias("probe")).distinct()
    candidate_codes = prefilter_targets(
        unmatched_codes, code_rarities.selectExpr("code AS target"), config.code_edits
    )
    candidate_rarities = materialize(
        semi_join(code_rarities, candidate_codes.toDF("code"), ["code"])
    )
    shop_keys = bloom_prefilter(shop_keys, candidate_rarities, ["code"])
    number_pairs = _match_similar_numbers(
        unmatched_lines, shop_keys, config.number_edits
    ).toDF("written", "number")
    flagged_lines = flag_matches(unmatched_lines, code_rarities, ["code"], "is_sold")
    flagged_lines = flagged_lines.withColumnRenamed("number", "written")
    candidates = materialize(
        _match_similar_codes(
            materialize(flagged_lines.join(number_pairs, "written")), shop_keys, config
        )
    )

    order_pair_key = ["is_drill", "written", "increment_id"]
    adjusted_rarity = greatest(
        col("rarity") - RARITY_PER_EDIT * col("distance"), lit(0.0)
    )
    eligible_matches = candidates.where("distance = 0 OR NOT is_sold")
    basket_features = (
        lookup(
            eligible_matches,
            candidate_rarities.withColumnRenamed("code", "target"),
            ["target"],
        )
        .groupBy(*order_pair_key, *_LINE_KEY, "basket")
        .agg(F.max(adjusted_rarity).alias("rarity"))
        .groupBy(order_pair_key)
        .agg(
            (count("*") / F.max("basket")).alias("basket_share"),
            F.round(least(F.sum("rarity"), lit(DECISIVE_RARITY)), 9).alias(
                "basket_rarity"
            ),
        )
    )
    return lookup(candidates, basket_features, order_pair_key).withColumn(
        "number_changed", lit(1.0)
    )


def _add_synthetic_typos(lines: DataFrame) -> DataFrame:
    """Inject typos into some codes and order numbers. All lines of an order get the same number."""
    has_number_typo = _chance("number", "order_no") < NUMBER_TYPO_SHARE
    lines = _inject_typo(lines, "number", has_number_typo, "order_no")
    for attempt in ("first", "second"):
        has_code_typo = _chance(attempt, *JOIN_KEY) < CODE_TYPO_PROBABILITY
        lines = _inject_typo(lines, "code", has_code_typo, "order_no", "code")
    return lines


def _inject_typo(
    keys: DataFrame, column: str, condition: Column, *seed_columns: str
) -> DataFrame:
    """Replace, delete or insert one character of ``column`` in rows matching ``condition``."""
    position = (_chance("place", *seed_columns) * length(column)).cast("int") + 1
    digit = (_chance("digit", *seed_columns) * 10).cast("int").cast("string")
    edit_type = (_chance("kind", *seed_columns) * 3).cast("int")
    replacement = when(edit_type == 1, "").otherwise(digit)
    replaced_length = (edit_type < 2).cast("int")
    mistyped = overlay(column, replacement, position, replaced_length)
    return keys.withColumn(column, when(condition, mistyped).otherwise(col(column)))


def _chance(salt: str, *seed_columns: str) -> Column:
    """Hash ``salt`` and ``seed_columns`` to a value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(salt), *seed_columns), 32) / 2**32
