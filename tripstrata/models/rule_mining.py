"""Mine data quality rules missing from the rule table, using patterns found in trusted trips.

A trip is trusted if it is clean and passes every existing rule. Candidates cover allowed values,
ranges, not-null constraints and cross-column relationships. They are evaluated against all trips,
and redundant ones are dropped. The number of statistics collected to the driver per column is
bounded regardless of table size.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr

from tripstrata.functions.numbers import round_to_significant_digits
from tripstrata.functions.sql import array_literal, all_finite, literal, named_exprs
from tripstrata.operators.quantiles import (
    count_values,
    low_cardinality_values_at_ranks,
    quantile_rank_sql,
)
from tripstrata.operators.rulebook import Rulebook, mark_passing, count_outcome_patterns
from tripstrata.operators.rules import Rule
from tripstrata.schema import CHARGE_COLUMNS, NUMERIC_COLUMNS, TRIP_TYPES
from tripstrata.session import create_local_df
from tripstrata.sources.scratch import truncate_lineage
from tripstrata.trips.screening import with_clean_flag

# A rule may reject at most this share of the trusted trips, half of it in each tail.
MAX_VIOLATION_SHARE = 0.01
# Minimum frequencies for a value to enter a code list, which must cover all but the allowed
# violations. Integer and string columns use the first threshold that reaches this coverage,
# regardless of list length. A measure gets a code list only if a few frequent values dominate it.
CODE_SHARES = (0.002, 0.0005, 0.0001, 0.00002)
MEASURE_CODE_SHARES = (0.02,)
# Minimum sample size per code; with fewer trips, a charge could be constant by chance.
MIN_CODE_TRIPS = 500

_FLAG_COLUMN = "store_and_fwd_flag"
_NUMERIC_RULE_COLUMNS = (*NUMERIC_COLUMNS, "trip_duration_min")
_MONEY_COLUMNS = (*CHARGE_COLUMNS, "total_amount")
_MAGNITUDE_COLUMNS = (
    "total_amount",
    "fare_amount",
    "trip_distance",
    "trip_duration_min",
)
_PRICING_CODE_COLUMNS = ("ratecodeid", "payment_type")


@dataclass(frozen=True)
class CandidateRule(Rule):
    """A proposed rule and the kind of pattern it was mined from."""

    kind: str


def suggest_rules(trips: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Suggest rules to add to a rulebook, ordered by newly detected violations, descending.

    ``fired_count`` is the number of trips a rule rejects, and ``new_count`` is how many of those
    pass every existing rule. A rule that never fires only protects against future bad data, and
    is suggested unless the rulebook already has a rule on the same columns.
    """
    flagged_trips = with_clean_flag(
        mark_passing(trips, rulebook, "passes_book")
    ).selectExpr("*", "passes_book AND is_clean AS is_trusted")
    candidates = dict(enumerate(mine_candidates(flagged_trips.filter("is_trusted"))))
    patterns = count_outcome_patterns(
        flagged_trips, Rulebook(candidates, {}), by=["passes_book", "is_trusted"]
    )
    (trusted_total,) = (
        patterns.filter("is_trusted").selectExpr("coalesce(sum(row_count), 0)").first()
    )
    violation_counts = (
        patterns.withColumn("candidate", explode("fired"))
        .groupBy("candidate")
        .agg(
            *named_exprs(
                fired_count="sum(row_count)",
                new_count="sum(if(passes_book, row_count, 0))",
                trusted_count="sum(if(is_trusted, row_count, 0))",
            )
        )
    )
    return (
        _build_candidate_table(trips.sparkSession, candidates, rulebook)
        .join(violation_counts, "candidate", "left")
        .fillna(0)
        .withColumn(
            "trusted_share", expr(f"try_divide(trusted_count, {trusted_total})")
        )
        .filter(f"trusted_share <= {MAX_VIOLATION_SHARE}")
        .filter("new_count > 0 OR (fired_count = 0 AND NOT is_guarded)")
        .drop("candidate", "is_guarded", "trusted_count")
        .orderBy(desc("new_count"), "rule_name")
    )


def mine_candidates(trusted_trips: DataFrame) -> Iterator[CandidateRule]:
    """Yield candidate rules mined from trusted trips, without evaluating them."""
    histograms = truncate_lineage(_build_histograms(trusted_trips))
    quantiles, quantiles_by_code = _compute_quantiles(histograms)
    code_lists = _numeric_code_lists(histograms) | {
        _FLAG_COLUMN: _flag_code_list(trusted_trips)
    }

    for column in (*_NUMERIC_RULE_COLUMNS, _FLAG_COLUMN):
        yield CandidateRule(f"{column}_missing", f"{column} IS NULL", "required")
        if code_lists[column]:
            is_unknown_code = f"{column} NOT IN ({', '.join(code_lists[column])})"
            yield CandidateRule(f"{column}_unknown_value", is_unknown_code, "code_list")
        elif column in quantiles:
            yield from _mine_range_rules(column, quantiles[column])
    yield from _mine_ratio_rules(quantiles)
    yield from _mine_ordering_rules(quantiles)
    yield from _mine_fixed_charge_rules(quantiles, quantiles_by_code)
    has_total_mismatch = f"abs(total_amount - ({' + '.join(CHARGE_COLUMNS)})) > 0.005"
    yield CandidateRule("total_amount_not_sum_of_charges", has_total_mismatch, "sum")


def _build_histograms(trusted_trips: DataFrame) -> DataFrame:
    """Build a histogram for each numeric column, log ratio ``a/b``, and charge per pricing code.

    Values are binned to four significant digits to bound the histogram size. A bin's ``value`` is
    its most frequent exact value, and ``exact_copies`` is that value's count.
    """
    specs = [(name, "", name) for name in _NUMERIC_RULE_COLUMNS]
    specs += [
        (f"{a}/{b}", "", f"ln(try_divide({a}, {b}))")
        for a, b in combinations(_MAGNITUDE_COLUMNS, 2)
    ]
    specs += [
        (charge, code, charge)
        for code in _PRICING_CODE_COLUMNS
        for charge in CHARGE_COLUMNS
    ]
    quantities, code_columns, _ = map(array_literal, zip(*specs))
    stack_args = ", ".join(
        f"{index}, {code or 'NULL'}, double({value})"
        for index, (_, code, value) in enumerate(specs)
    )
    values = trusted_trips.selectExpr(
        f"stack({len(specs)}, {stack_args}) AS (place, code, value)"
    )
    mode_sql = "max(struct(copies, value)).value"
    bins = (
        count_values(values.filter(all_finite("value")), ["place", "code"])
        .groupBy("place", "code", round_to_significant_digits("value", 4).alias("bin"))
        .agg(
            *named_exprs(
                value=mode_sql, exact_copies="max(copies)", copies="sum(copies)"
            )
        )
    )
    return bins.selectExpr(
        "*",
        f"{quantities}[place] AS quantity",
        f"nullif({code_columns}[place], '') AS code_column",
    )


def _compute_quantiles(histograms: DataFrame) -> tuple[dict[str, Row], list[Row]]:
    """Compute the tail quantiles and median of each quantity, overall and per frequent code."""
    tail = MAX_VIOLATION_SHARE / 2
    ranks = {
        "low": quantile_rank_sql(tail),
        "median": quantile_rank_sql(0.5),
        "high": quantile_rank_sql(1 - tail),
    }
    rows = (
        low_cardinality_values_at_ranks(
            histograms, ["quantity", "code_column", "code"], ranks
        )
        .selectExpr(
            "*", "sum(total) OVER (PARTITION BY quantity, code_column) AS all_codes"
        )
        .filter(f"total >= {CODE_SHARES[0]} * all_codes")
        .collect()
    )
    overall = {row.quantity: row for row in rows if row.code_column is None}
    return overall, sorted(row for row in rows if row.code is not None)


def _numeric_code_lists(histograms: DataFrame) -> dict[str, list[str]]:
    total_sql = "sum(copies) OVER (PARTITION BY quantity)"
    frequent_values = (
        histograms.filter("code_column IS NULL")
        .selectExpr("quantity", "value", f"exact_copies / {total_sql} AS share")
        .filter(f"share >= {CODE_SHARES[-1]}")
        .collect()
    )

    def select_codes(name: str) -> list[float]:
        shares = {
            row.value: row.share for row in frequent_values if row.quantity == name
        }
        return _select_common_codes(
            shares,
            CODE_SHARES if TRIP_TYPES.get(name) == "int" else MEASURE_CODE_SHARES,
        )

    return {
        name: list(map(_format_number, select_codes(name)))
        for name in _NUMERIC_RULE_COLUMNS
    }


def _flag_code_list(trusted_trips: DataFrame) -> list[str]:
    counts = truncate_lineage(
        trusted_trips.select(_FLAG_COLUMN).dropna().groupBy(_FLAG_COLUMN).count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent_values = counts.filter(col("count") >= CODE_SHARES[-1] * total).collect()
    return list(
        map(
            literal,
            _select_common_codes(
                {flag: count / total for flag, count in frequent_values}, CODE_SHARES
            ),
        )
    )


def _select_common_codes(shares: dict, thresholds: Sequence[float]) -> list:
    """Return the frequent values that cover nearly all of a column, or an empty list if none do."""
    for threshold in thresholds:
        codes = [value for value, share in shares.items() if share >= threshold]
        if sum(map(shares.get, codes)) >= 1 - MAX_VIOLATION_SHARE:
            return sorted(codes)
    return []


def _format_number(value: float) -> str:
    return repr(value).removesuffix(".0")


def _mine_range_rules(column: str, stats: Row) -> Iterator[CandidateRule]:
    """Yield a range rule with each bound twice as far from the median as its tail quantile."""
    low = 2 * stats.low - stats.median
    high = 2 * stats.high - stats.median
    if not math.isfinite(high - low):
        return
    if stats.low >= 0:
        low = max(low, 0)
    step = 10.0 ** (math.floor(math.log10(high - low)) - 1) if high > low else 0.01
    bounds = (
        f"{math.floor(low / step) * step:.10g} AND {math.ceil(high / step) * step:.10g}"
    )
    yield CandidateRule(
        f"{column}_out_of_range", f"{column} NOT BETWEEN {bounds}", "range"
    )


def _mine_ratio_rules(quantiles: dict[str, Row]) -> Iterator[CandidateRule]:
    """Yield rules for column pairs whose ratio varies less than the more variable column does."""

    def compute_log_range(name: str) -> float:
        stats = quantiles[name]
        return math.log(stats.high / stats.low) if stats.low > 0 else math.inf

    for a, b in combinations(_MAGNITUDE_COLUMNS, 2):
        ratio = quantiles.get(f"{a}/{b}")
        if ratio and ratio.high - ratio.low < max(
            compute_log_range(a), compute_log_range(b)
        ):
            bounds = f"{math.exp(ratio.low) / 2:.3g} * {b} AND {math.exp(ratio.high) * 2:.3g} * {b}"
            condition = f"{a} > 0 AND {b} > 0 AND {a} NOT BETWEEN {bounds}"
            yield CandidateRule(f"{a}_per_{b}_unusual", condition, "ratio")


def _mine_ordering_rules(quantiles: dict[str, Row]) -> Iterator[CandidateRule]:
    """Yield ordering rules for amounts whose ranges overlap; otherwise the ordering is trivial."""
    for a, b in permutations([name for name in _MONEY_COLUMNS if name in quantiles], 2):
        if (
            quantiles[a].median < quantiles[b].median
            and quantiles[a].high > quantiles[b].low
        ):
            yield CandidateRule(f"{a}_above_{b}", f"{b} >= 0 AND {a} > {b}", "ordering")


def _mine_fixed_charge_rules(
    quantiles: dict[str, Row], quantiles_by_code: list[Row]
) -> Iterator[CandidateRule]:
    """Yield rules for charges that vary overall but are constant for a code, such as a flat fare."""
    for row in quantiles_by_code:
        overall = quantiles[row.quantity]
        if (
            row.total >= MIN_CODE_TRIPS
            and row.low == row.high
            and overall.low < overall.high
        ):
            name = f"{row.quantity}_unusual_for_{row.code_column}_{row.code}"
            condition = f"{row.code_column} = {row.code} AND {row.quantity} != {_format_number(row.low)}"
            yield CandidateRule(name, condition, "fixed_charge")


def _build_candidate_table(
    spark: SparkSession, candidates: dict[int, CandidateRule], rulebook: Rulebook
) -> DataFrame:
    """Build a DataFrame of candidates, renaming those that collide with an existing rule name.

    ``is_guarded`` is true if the rulebook already has a usable rule on the same columns.
    """
    existing_names = {rule.name for rule in rulebook.rules.values()}
    covered_column_sets = {
        _referenced_columns(rule) for rule in rulebook.usable.values()
    }
    rows = (
        (
            key,
            f"{rule.name}_learned" if rule.name in existing_names else rule.name,
            rule.condition,
            rule.kind,
            _referenced_columns(rule) in covered_column_sets,
        )
        for key, rule in candidates.items()
    )
    columns_ddl = (
        "rule_name string, rule_condition string, kind string, is_guarded boolean"
    )
    return create_local_df(spark, rows, f"candidate bigint, {columns_ddl}")


def _referenced_columns(rule: Rule) -> frozenset[str]:
    return frozenset(re.findall(r"\w+", rule.condition.lower())) & {
        *_NUMERIC_RULE_COLUMNS,
        _FLAG_COLUMN,
    }
