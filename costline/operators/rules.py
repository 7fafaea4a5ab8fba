"""Dated mapping rules with wildcards: pick the best rule valid on a date.

A rule applies to a row when its equality keys match, each wildcard key matches
or is ``*``, and the row's date lies in the rule's validity (both ends
inclusive, NULL open).  Validity filters *before* ranking, so an expired exact
rule yields to a live wildcard.  Among the applicable rules the winner has the
most exact wildcard keys in precedence order, then the latest ``valid_from``
(NULL last), then the highest ``line_no``.

Plan shape: the rule side is small and broadcast after a size check; every
kind has an equality key, so the join is a broadcast hash join with a residual
condition, never a nested loop.  The rules of a kind are numbered in order of
precedence, so the winner is a plain ``max`` in a hash aggregate grouped by the
row's own columns.  When the input is already hash-partitioned by one of those columns
(staged ledger lines are, by line id) the aggregate adds no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from costline.operators.lookup import small_side

WILDCARD = "*"

# A precedence is the rule's rank times this number plus its line number, an int.
_LINES = 1 << 32


@dataclass(frozen=True)
class RuleSpec:
    """How rows meet the rules of one kind.

    ``exact`` pairs (row column, rule column) that must be equal; ``wildcard``
    pairs that must be equal or ``*``, listed in precedence order.
    """

    kind: str
    exact: tuple
    wildcard: tuple
    target_columns: tuple


CENTRE = RuleSpec(
    kind="CENTRE",
    exact=(("business_unit", "business_unit"),),
    wildcard=(("company_code", "company_code"),),
    target_columns=("target_code",),
)

ACCOUNT = RuleSpec(
    kind="ACCOUNT",
    exact=(("object_account", "object_account"),),
    wildcard=(("company_code", "company_code"), ("subsidiary", "subsidiary")),
    target_columns=("target_code", "target_nature", "sign_multiplier"),
)

SERVICE = RuleSpec(
    kind="SERVICE",
    exact=(("object_account", "object_account"),),
    wildcard=(("company_code", "company_code"), ("business_unit", "business_unit"), ("subsidiary", "subsidiary")),
    target_columns=("target_code",),
)


def _prefixed(rules: DataFrame, spec: RuleSpec, source_system: str, tag: str) -> DataFrame:
    cols = {rc for _, rc in spec.exact} | {rc for _, rc in spec.wildcard}
    # One task orders the rules of one kind, which are as few as the lines of a rule file.
    order = W.orderBy(*[F.col(rc) != WILDCARD for _, rc in spec.wildcard], F.col("valid_from").asc_nulls_first(), "line_no")
    precedence = F.row_number().over(order).cast("bigint") * F.lit(_LINES) + F.col("line_no")
    return rules.where((F.col("rule_kind") == spec.kind) & (F.col("source_system") == source_system)).select(
        *[F.col(c).alias(f"{tag}{c}") for c in sorted(cols)],
        F.col("valid_from").alias(f"{tag}valid_from"),
        F.col("valid_to").alias(f"{tag}valid_to"),
        precedence.alias(f"{tag}precedence"),
    )


def with_rule_candidates(frame: DataFrame, rules: DataFrame, spec: RuleSpec, date_col: str, name: str,
                         source_system: str) -> DataFrame:
    """Left-join every applicable rule of ``spec.kind``; adds ``{name}_precedence`` (NULL when none applies)."""
    tag = f"__{name}_"
    r = small_side(_prefixed(rules, spec, source_system, tag), source=rules)
    d = F.col(date_col)
    cond = None
    for fc, rc in spec.exact:
        c = F.col(fc) == F.col(f"{tag}{rc}")
        cond = c if cond is None else cond & c
    for fc, rc in spec.wildcard:
        cond = cond & ((F.col(fc) == F.col(f"{tag}{rc}")) | (F.col(f"{tag}{rc}") == WILDCARD))
    cond = cond & (F.col(f"{tag}valid_from").isNull() | (F.col(f"{tag}valid_from") <= d))
    cond = cond & (F.col(f"{tag}valid_to").isNull() | (F.col(f"{tag}valid_to") >= d))
    joined = frame.join(r, cond, "left")
    rule_cols = [c for c in r.columns]
    return joined.withColumn(f"{name}_precedence", F.col(f"{tag}precedence")).drop(*rule_cols)


def winning_line(name: str) -> Column:
    """Aggregate giving the winning rule's line number from the highest precedence."""
    return (F.max(f"{name}_precedence") % F.lit(_LINES)).cast("int").alias(f"{name}_line_no")


def attach_rule_targets(frame: DataFrame, rules: DataFrame, name: str, targets: dict) -> DataFrame:
    """Join the winning rule's columns by line number; ``targets`` maps rule column to output name."""
    r = rules.select(F.col("line_no").alias(f"__{name}_ln"), *[F.col(k).alias(v) for k, v in targets.items()])
    out = frame.join(small_side(r, source=rules), F.col(f"{name}_line_no") == F.col(f"__{name}_ln"), "left")
    return out.drop(f"__{name}_ln")


def resolve(frame: DataFrame, rules: DataFrame, spec: RuleSpec, date_col: str, name: str, targets: dict,
            source_system: str) -> DataFrame:
    """Each row of ``frame`` (rows must be distinct) with the winning rule's targets and line number."""
    cols = frame.columns
    cand = with_rule_candidates(frame, rules, spec, date_col, name, source_system)
    picked = cand.groupBy(*cols).agg(winning_line(name))
    return attach_rule_targets(picked, rules, name, targets)
