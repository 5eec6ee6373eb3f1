"""Time-to-live purges and budgeted batches.

A TTL rule removes rows past an age cutoff that also meet an optional
condition. Without a budget it is a pair of filters: no shuffle, and the
cutoff reaches the Parquet scan. A budget (at most ``batch * max_passes``
rows, oldest first) labels each removed row with its batch number, the
set-based form of a loop that deletes one capped batch per pass.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.calendar import Age, cutoff, older_than
from ebbtide.operators.ranking import number_in_place, positions
from ebbtide.operators.split import Split, is_true, split_where


@dataclass(frozen=True)
class TtlRule:
    """Which rows of a table expire.

    ``time_col`` is compared with a cutoff ``age`` before the run, strictly
    (``inclusive=False``) or not; ``anchor`` is ``"date"`` (count back from
    midnight of the run date) or ``"timestamp"`` (keep the run's time of
    day). ``where`` is an optional extra condition as SQL text; ``statuses``
    restricts ``status_col`` to listed codes.
    """

    time_col: str
    age: Age
    inclusive: bool = False
    anchor: str = "date"
    status_col: str | None = None
    statuses: tuple = ()
    where: str | None = None
    order_keys: tuple = field(default=())

    def predicate(self, as_of) -> Column:
        p = older_than(F.col(self.time_col), cutoff(as_of, self.age, self.anchor), self.inclusive)
        if self.status_col is not None:
            p = p & F.col(self.status_col).isin(list(self.statuses))
        if self.where:
            p = p & F.expr(self.where)
        return p


def ttl_purge(
    df: DataFrame,
    time_col: str,
    age: Age,
    as_of,
    inclusive: bool = False,
    anchor: str = "date",
    where: Column | str | None = None,
) -> Split:
    """Remove rows past an age cutoff that also meet ``where``.

    A NULL time or a NULL condition keeps the row.
    """
    p = older_than(F.col(time_col), cutoff(as_of, age, anchor), inclusive)
    if where is not None:
        p = p & (F.expr(where) if isinstance(where, str) else where)
    return split_where(df, p)


def apply_rule(df: DataFrame, rule: TtlRule, as_of) -> Split:
    """Split a table by its TTL rule."""
    return split_where(df, rule.predicate(as_of))


def budget_order(df: DataFrame, time_col: str, tie_breakers: Sequence[str] | None = None) -> list[Column]:
    """Oldest first, then the tie-breakers (every other column by default)."""
    rest = list(tie_breakers) if tie_breakers is not None else [c for c in df.columns if c != time_col]
    return [F.col(time_col).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


#: Accuracy asked of approximate percentiles; a rank is off by at most one part in so many.
PERCENTILE_ACCURACY = 10_000
#: Shares of the rows at which heads may end, each twice the one before.
HEAD_SHARES = [min(1.0, 2**i / PERCENTILE_ACCURACY) for i in range(1, 15)]


def head_by_lead(df: DataFrame, lead: str, budget: int, nulls_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a head that holds its first ``budget`` rows by ``lead`` ascending, and the rest.

    One aggregate over ``lead`` counts the rows and finds approximate
    percentiles; the head ends at the first that surely lies past the budget.
    Only the head then needs sorting, so a small budget over a huge table
    sorts little.
    """
    # Percentiles of long integers are rounded to doubles, so both sides are compared as such.
    c = F.col(lead).cast("double") if dict(df.dtypes)[lead] == "bigint" else F.col(lead)
    rows, ends = df.agg(F.count(lead), F.percentile_approx(c, HEAD_SHARES, PERCENTILE_ACCURACY)).first()
    needed = budget / max(1, rows) + 2 / PERCENTILE_ACCURACY
    end = next((e for share, e in zip(HEAD_SHARES, ends or []) if share >= needed), None)
    upto = c.isNotNull() if end is None else is_true(c <= _literal(end, df.select(c).dtypes[0][1]))
    if nulls_first or budget > rows:
        upto = upto | c.isNull()
    return df.filter(upto), df.filter(~upto)


def label_batches(
    eligible: DataFrame,
    order: Sequence[Column],
    batch: int = 1000,
    max_passes: int = 200,
    batch_col: str = "batch",
    lead: str | None = None,
    lead_nulls_first: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Label the first ``batch * max_passes`` eligible rows with their batch.

    Returns ``(labelled, beyond)``: labelled rows carry ``batch = ceil(p /
    batch)`` for their position ``p`` under ``order``; ``beyond`` holds the
    eligible rows past the budget. Positions come from a distributed sort,
    so no single task holds the budget. When ``order`` starts with
    ``lead`` ascending, :func:`head_by_lead` first narrows the rows to sort.
    """
    budget = batch * max_passes
    tail = None
    if lead is not None:
        eligible, tail = head_by_lead(eligible, lead, budget, lead_nulls_first)
    pos = positions(eligible, order, "_ebb_pos")
    labelled = pos.filter(F.col("_ebb_pos") <= budget).withColumn(
        batch_col, F.ceil(F.col("_ebb_pos") / F.lit(batch)).cast("int")
    )
    beyond = pos.filter(F.col("_ebb_pos") > budget).drop("_ebb_pos")
    if tail is not None:
        beyond = beyond.unionByName(tail)
    return labelled.drop("_ebb_pos"), beyond


def budgeted_purge(
    df: DataFrame,
    eligible: Column,
    order: Sequence[Column],
    batch: int = 1000,
    max_passes: int = 200,
    batch_col: str = "batch",
    lead: str | None = None,
) -> Split:
    """Remove at most ``batch * max_passes`` eligible rows, oldest first.

    ``removed`` carries ``batch_col``; ineligible rows and eligible rows
    beyond the budget survive. Name the time column as ``lead`` (the first
    key of ``order``, ascending with NULLs last) to sort only the head.
    """
    hit = is_true(eligible)
    labelled, beyond = label_batches(df.filter(eligible), order, batch, max_passes, batch_col, lead)
    kept = df.filter(~hit).unionByName(beyond)
    return Split(kept=kept, removed=labelled)


def _literal(value, dtype: str) -> Column:
    """A typed literal; times go through ISO text so no time zone is applied."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, (_dt.datetime, _dt.date)):
        return F.lit(value.isoformat()).cast(dtype)
    return F.lit(value).cast(dtype)


def drop_first_rows(df: DataFrame, eligible: Column, order_cols: Sequence[str], k: int) -> DataFrame:
    """``df`` minus, as a bag, the first ``k`` eligible rows by ``order_cols`` ascending, NULLs first.

    ``order_cols`` should list every column, so rows that tie are identical.
    The batch is found with a bounded top-``k``; its last row is the
    boundary. Eligible rows after the boundary survive, rows before it go,
    and of the ``n`` copies equal to the boundary, the ``m`` in the batch go.
    Nothing is shuffled but the top-``k`` candidates and a few counts; one
    row, the boundary, reaches the driver.
    """
    cols = list(order_cols)
    el = df.filter(eligible)
    rest = df.filter(~is_true(eligible))
    key = F.struct(*[F.col(c) for c in cols])
    top = el.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(k)
    copies = top.groupBy(*cols).agg(F.count(F.lit(1)).alias("_ebb_m"))
    edge = copies.agg(F.sum("_ebb_m").alias("taken"), F.max(F.struct(key.alias("row"), F.col("_ebb_m").alias("m"))).alias("last")).first()
    if (edge["taken"] or 0) < k:
        return rest
    if k < 1:
        return df
    last, m = edge["last"]
    types = dict(df.dtypes)
    boundary = F.struct(*[_literal(last[c], types[c]).alias(c) for c in cols])
    after = el.filter(key > boundary)
    equal = el.filter(key.eqNullSafe(boundary))
    survivors = number_in_place(equal, "_ebb_copy").filter(F.col("_ebb_copy") > m).drop("_ebb_copy")
    return rest.unionByName(after).unionByName(survivors)


def first_batch(eligible: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` eligible rows in a fixed order (one capped delete)."""
    return eligible.orderBy(*order).limit(k)
