"""Many capped archive passes in a row, each on what the one before left.

A pass depends on all earlier ones, but sees little of a large table: its caps
bound the groups, low keys and archived keys it looks at. So Spark joins and
filters the tables down to the rows that the next passes can reach, and those
few rows then take all these passes in one go.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.calendar import cutoff, older_than, run_date
from ebbtide.operators.archive import ArchivePolicy, PassCaps
from ebbtide.operators.ranking import lowest, over_quota_groups, recency_order, top_per_group
from ebbtide.operators.split import is_true, semi_join


def pass_rows(live: DataFrame, archive: DataFrame, policy: ArchivePolicy, as_of) -> DataFrame:
    """Live rows as capped passes read them.

    ``group`` is NULL where the surplus sweep spares the row; ``archived`` and
    ``today`` tell whether the archive holds its key at all, or with today's date.
    """
    key, group, time = policy.key, F.col(policy.group), F.col(policy.time_col)
    today = F.coalesce(F.col(policy.archive_date_col) == run_date(as_of), F.lit(False))
    known = archive.groupBy(key).agg(F.max(today).alias("today"))
    return live.where(F.col(key).isNotNull()).select(key, policy.group, policy.time_col).join(known, key, "left").select(
        F.col(key).alias("key"),
        F.when(~policy.exempt.predicate(group), group).alias("group"),
        time.alias("time"),
        is_true(older_than(time, cutoff(as_of, policy.age))).alias("aged"),
        F.col("today").isNotNull().alias("archived"),
        F.coalesce("today", F.lit(False)).alias("today"),
    )


def _groups_in_reach(counts: list[int], keep: int, max_groups: int, gone: int) -> int:
    """How many of the lowest over-quota groups can be among the ``max_groups`` lowest before ``gone`` deletions are over.

    A group is reached only after all but ``max_groups - 1`` of those below it
    fell to their quota, which costs at least the smallest surpluses among them.
    """
    largest, spent = [], 0
    for n, count in enumerate(counts):
        if spent > gone or not max_groups:
            return n
        heapq.heappush(largest, count - keep)
        if len(largest) >= max_groups:
            spent += heapq.heappop(largest)
    return len(counts)


def within_reach(rows: DataFrame, keep: int, caps: PassCaps, passes: int) -> DataFrame:
    """Those of ``rows`` (see :func:`pass_rows`) that the next ``passes`` capped passes can look at.

    All passes together delete ``passes * max_deletes`` rows at most. That bounds
    the groups, low keys and archived keys they get to see, and how many of a
    busy group's newest and lowest rows. So the result's size follows from the
    caps and passes, not from the table.
    """
    gone = passes * caps.max_deletes
    # A number of rows that the caps fix.
    groups = lowest(over_quota_groups(rows, "group", keep), "group", caps.max_groups + gone).toArrow().to_pydict()
    n = _groups_in_reach(groups["row_count"], keep, caps.max_groups, gone)
    low = lowest(rows.select("key"), "key", caps.head + gone).agg(F.max("key").alias("last_low"))
    today = lowest(rows.where("today").select("key"), "key", gone).agg(F.max("key").alias("last_today"))
    columns, near = rows.columns, F.expr("coalesce(key <= last_low OR (today AND key <= last_today), false)")
    # One row.
    rows = rows.crossJoin(F.broadcast(low.crossJoin(today)))
    if not n:
        return rows.where(near).select(columns)
    seen = F.coalesce(F.col("group") <= F.lit(groups["group"][n - 1]), F.lit(False))
    newest, first = keep + gone + 1, keep + gone + caps.max_rows
    busy = [g for g, count in zip(groups["group"][:n], groups["row_count"]) if count > newest + first]
    if not busy:
        return rows.where(near | seen).select(columns)
    # Such a group cannot fall to its quota, so there are at most max_groups of them here.
    is_busy = F.coalesce(F.col("group").isin(busy), F.lit(False))
    crowd = rows.where(is_busy)
    by_key = Window.partitionBy("group").orderBy("key")
    lowest_keys = crowd.select("key", "group").withColumn("nth", F.row_number().over(by_key)).where(F.col("nth") <= first)
    wanted = top_per_group(crowd, "group", "time", "key", newest).select("key").unionByName(lowest_keys.select("key"))
    wanted = wanted.unionByName(crowd.where(near).select("key"))
    return rows.where((near | seen) & ~is_busy).unionByName(semi_join(crowd, wanted, "key")).select(columns)


def repeat_passes(rows: DataFrame, keep: int, caps: PassCaps, numbers: range) -> DataFrame:
    """Keys that one capped pass per number changes, with the pass that ``appended`` or ``deleted`` each.

    Each pass does what :func:`~ebbtide.operators.archive.capped_pass` does to
    whole tables. ``rows`` are what :func:`within_reach` leaves for so many
    passes; they meet in one task, since each pass needs the result of the last.
    """

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        key, aged, archived, today = (table[c].to_numpy().copy() for c in ("key", "aged", "archived", "today"))
        # Rows come sorted by group, so the codes are in the groups' order; 0 stands for no group.
        group = table["group"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
        same = np.concatenate(([False], (key[1:] == key[:-1]) & (group[1:] == group[:-1])))
        by_key = np.argsort(key, kind="stable")
        alive = np.ones(len(key), bool)
        appended, deleted = np.zeros(len(key), np.int32), np.zeros(len(key), np.int32)

        def first(wanted: np.ndarray, n: int) -> np.ndarray:
            """Those of the ``wanted`` rows with the ``n`` lowest keys."""
            at = by_key[wanted[by_key]]
            return wanted if len(at) <= n else wanted & (key <= key[at[n - 1]]) if n else np.zeros_like(wanted)

        for k in numbers:
            sizes = np.bincount(group[alive], minlength=1)
            sizes[0] = 0
            over = np.zeros(len(sizes), bool)
            over[np.flatnonzero(sizes > keep)[: caps.max_groups]] = True
            at = np.flatnonzero(alive)
            at = at[over[group[at]]]
            nth = np.arange(len(at))
            # Copies of one row share its place.
            place = np.maximum.accumulate(np.where(same[at], 0, nth)) - np.maximum.accumulate(np.where(np.diff(group[at], prepend=-1), nth, 0))
            surplus = np.zeros(len(key), bool)
            surplus[at[place >= keep]] = True
            new = (first(surplus, caps.max_rows) | (first(alive, caps.head) & aged)) & ~archived
            archived |= new
            today |= new
            appended[new] = k
            doomed = first(alive & today, caps.max_deletes)
            if not doomed.any():
                break
            deleted[doomed] = k
            alive &= ~doomed
        changed = (appended > 0) | (deleted > 0)
        columns = [pa.array(key[changed]), *(pa.array(x[changed], mask=x[changed] == 0) for x in (appended, deleted))]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "appended", "deleted"])

    ordered = rows.repartition(1).sortWithinPartitions(F.col("group").asc_nulls_first(), *recency_order("time", "key"))
    return ordered.select("key", "group", "aged", "archived", "today").mapInArrow(passes, "key bigint, appended int, deleted int")
