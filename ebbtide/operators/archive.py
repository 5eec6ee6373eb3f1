"""Archive moves: copy surplus and aged rows to an archive, drop them from live.

A live row is *surplus* when it ranks beyond the newest ``keep`` rows of its
(non-NULL, non-exempt) group, and *aged* when its time is before the cutoff.
Exemption covers only surplus; a NULL time never ages; a NULL group is never
surplus.

The uncapped move reads each table once: the kept set (each group's newest
``keep`` keys, computed with map-side limiting) is joined to live rows on the
unique row key, which spreads evenly however skewed the groups are. Rows are
archived once: ids already in the archive are not copied again, but are still
removed from live, as are live ids archived today by an interrupted run.

The capped form reproduces one bounded pass of a batch job (a few hundred
groups and ids); its caps keep every driver-bound step small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.calendar import Age, cutoff, older_than, run_date
from ebbtide.operators.ranking import lowest, over_quota_groups, top_per_group
from ebbtide.operators.split import Split, is_true, key_set, semi_join
from ebbtide.streaming.workdir import work_dir


@dataclass(frozen=True)
class Exemption:
    """Groups spared from the surplus sweep: listed ids, ids at or above a floor, or both."""

    ids: tuple = ()
    min_id: int | None = None

    def predicate(self, c: Column) -> Column:
        """True for exempt groups; NULL for a NULL group (callers test ``isNotNull`` first)."""
        parts = []
        if self.ids:
            parts.append(c.isin(list(self.ids)))
        if self.min_id is not None:
            parts.append(c >= F.lit(self.min_id))
        if not parts:
            return F.lit(False)
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out


NO_EXEMPTION = Exemption()


@dataclass(frozen=True)
class ArchivePolicy:
    """How live rows move to an archive."""

    group: str
    time_col: str
    key: str
    keep: int
    age: Age
    exempt: Exemption = NO_EXEMPTION
    null_columns: Mapping[str, str] = field(default_factory=dict)
    archive_date_col: str = "archive_date"


def null_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or overwrite columns as typed NULLs (e.g. IP and device)."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in columns.items()})


def stamp_archive_date(df: DataFrame, as_of, col: str = "archive_date") -> DataFrame:
    """Add the run date as ``col``."""
    return df.withColumn(col, run_date(as_of))


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in that order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def to_archive_shape(df: DataFrame, archive_columns: Sequence[str], policy: ArchivePolicy, as_of) -> DataFrame:
    """Shape live rows as archive rows: NULL columns, run date, archive column order."""
    out = stamp_archive_date(null_columns(df, policy.null_columns), as_of, policy.archive_date_col)
    return project_columns(out, archive_columns)


def flag_rows(live: DataFrame, policy: ArchivePolicy, as_of) -> DataFrame:
    """Live rows with boolean ``surplus`` and ``aged`` flags."""
    g = F.col(policy.group)
    in_scope = g.isNotNull() & ~policy.exempt.predicate(g)
    kept = (
        top_per_group(live.filter(in_scope), policy.group, policy.time_col, policy.key, policy.keep)
        .select(policy.key)
        .withColumn("_ebb_top", F.lit(True))
    )
    aged = is_true(older_than(F.col(policy.time_col), cutoff(as_of, policy.age)))
    return live.join(kept, policy.key, "left").select(
        *live.columns,
        (in_scope & F.col("_ebb_top").isNull()).alias("surplus"),
        aged.alias("aged"),
    )


def preview(live: DataFrame, policy: ArchivePolicy, as_of) -> DataFrame:
    """Rows a move would select, with why: ``surplus`` and ``aged`` flags."""
    flagged = flag_rows(live, policy, as_of)
    return flagged.filter(F.col("surplus") | F.col("aged"))


class ArchiveResult(NamedTuple):
    """What an archive move produces."""

    moved: DataFrame  # rows appended to the archive
    live: Split  # survivors and rows removed from live
    archive: DataFrame  # the archive after the append
    cached: tuple = ()  # persisted intermediates; see :func:`release`


def release(result: ArchiveResult) -> None:
    """Drop the intermediates an archive move persisted."""
    for df in result.cached:
        df.unpersist()


def archive_move(
    live: DataFrame, archive: DataFrame, policy: ArchivePolicy, as_of, dedupe: bool = True, materialize: bool = False, flagged: DataFrame | None = None
) -> ArchiveResult:
    """Copy surplus and aged rows to the archive once; drop them from live.

    ``moved`` holds selected rows not yet in the archive, shaped as archive
    rows. Live loses every selected row plus any row archived today (an
    earlier run that stopped between copy and delete), so a rerun moves
    nothing. ``dedupe=False`` copies selected rows even if already archived.
    ``materialize=True`` persists the flagged live rows (memory, then disk),
    so writing both the archive rows and the survivors shuffles the live
    table once; call :func:`release` after the writes. A caller that already
    holds the live rows as :func:`flag_rows` marks them passes them as ``flagged``.
    """
    key = policy.key
    flagged = flag_rows(live, policy, as_of) if flagged is None else flagged
    cached = ()
    if materialize:
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        cached = (flagged,)
    hit = F.col("surplus") | F.col("aged")
    selected = flagged.filter(hit).drop("surplus", "aged")
    archived_ids = key_set(archive, key)
    to_copy = selected.join(archived_ids, key, "left_anti") if dedupe else selected
    moved = to_archive_shape(to_copy, archive.columns, policy, as_of)
    archived_today = key_set(archive.filter(F.col(policy.archive_date_col) == run_date(as_of)), key)
    rest = flagged.filter(~hit).drop("surplus", "aged")
    kept = rest.join(archived_today, key, "left_anti").select(*live.columns)
    removed = selected.unionByName(rest.join(archived_today, key, "left_semi").select(*live.columns))
    return ArchiveResult(moved=moved, live=Split(kept=kept, removed=removed), archive=archive.unionByName(moved), cached=cached)


def merge_into_archive(archive: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Append candidates whose key is not yet archived; existing rows stay as they are."""
    new = candidates.join(key_set(archive, key), key, "left_anti")
    return archive.unionByName(new.select(*archive.columns))


def reconcile_archived(live: DataFrame, archive: DataFrame, key: str, on_date=None, max_keys: int | None = None, as_of=None) -> Split:
    """Live rows whose key is in the archive (with ``archive_date`` = the run date if given).

    ``on_date=None`` with ``as_of`` set matches today's archive rows; with
    neither, any date matches. ``max_keys`` keeps only the lowest keys, the
    cap being applied after matching live keys.
    """
    arch = archive
    if as_of is not None:
        arch = arch.filter(F.col("archive_date") == run_date(as_of))
    elif on_date is not None:
        arch = arch.filter(F.col("archive_date") == F.to_date(F.lit(str(on_date))))
    matched = semi_join(live, arch, key)
    if max_keys is not None:
        ids = lowest(matched.select(key), key, max_keys)
        matched = semi_join(live, F.broadcast(ids), key)
        return Split(kept=live.join(F.broadcast(ids), key, "left_anti").select(*live.columns), removed=matched)
    return Split(kept=live.join(key_set(arch, key), key, "left_anti").select(*live.columns), removed=matched)


def surplus_batch(live: DataFrame, policy: ArchivePolicy, max_groups: int, max_rows: int) -> DataFrame:
    """One capped surplus sweep: keys of the lowest over-quota groups' surplus rows.

    Takes the ``max_groups`` lowest non-exempt groups with more than ``keep``
    rows, then the ``max_rows`` lowest surplus keys among their rows.
    """
    g = F.col(policy.group)
    scoped = live.filter(g.isNotNull() & ~policy.exempt.predicate(g))
    groups = lowest(over_quota_groups(scoped, policy.group, policy.keep).select(policy.group), policy.group, max_groups)
    # At most max_groups rows: a bound fixed by the cap.
    rows = scoped.join(F.broadcast(groups), policy.group, "left_semi")
    kept = top_per_group(rows, policy.group, policy.time_col, policy.key, policy.keep).select(policy.key)
    surplus = rows.select(policy.key).join(kept, policy.key, "left_anti")
    return lowest(surplus, policy.key, max_rows)


def aged_head_batch(live: DataFrame, key: str, time_col: str, limit: Column, head: int) -> DataFrame:
    """One capped age sweep: the ``head`` lowest keys first, then those before ``limit``."""
    return lowest(live.select(key, time_col), key, head).filter(F.col(time_col).cast("timestamp_ntz") < limit)


class PassResult(NamedTuple):
    """One capped archive pass."""

    surplus: DataFrame  # keys chosen by the surplus sweep
    aged: DataFrame  # keys and times chosen by the age sweep
    appended: DataFrame  # rows appended to the archive
    deleted: DataFrame  # live rows deleted
    live: DataFrame  # live after the pass
    archive: DataFrame  # archive after the pass


@dataclass(frozen=True)
class PassCaps:
    """Caps of one pass: groups and rows of the surplus sweep, head of the age sweep, deletions."""

    max_groups: int = 100
    max_rows: int = 500
    head: int = 500
    max_deletes: int = 1000


def capped_pass(live: DataFrame, archive: DataFrame, policy: ArchivePolicy, as_of, caps: PassCaps = PassCaps()) -> PassResult:
    """One bounded archive pass.

    Both sweeps read the unchanged live table; a row found by both is
    appended once, and not if already archived. The pass then deletes the
    ``max_deletes`` lowest live keys archived today. Every key set here is
    bounded by a cap, so they are broadcast.
    """
    key = policy.key
    s = surplus_batch(live, policy, caps.max_groups, caps.max_rows)
    a = aged_head_batch(live, key, policy.time_col, cutoff(as_of, policy.age), caps.head)
    chosen = s.select(key).unionByName(a.select(key)).distinct()
    rows = live.join(F.broadcast(chosen), key, "left_semi")
    # Only the chosen keys are looked up, so the archive is scanned but not shuffled.
    archived = archive.select(key).join(F.broadcast(chosen), key, "left_semi").distinct()
    new_rows = rows.join(F.broadcast(archived), key, "left_anti")
    appended = to_archive_shape(new_rows, archive.columns, policy, as_of)
    archive_after = archive.unionByName(appended)
    today = archive_after.filter(F.col(policy.archive_date_col) == run_date(as_of)).select(key)
    doomed = lowest(semi_join(live.select(key), today, key), key, caps.max_deletes)
    deleted = live.join(F.broadcast(doomed), key, "left_semi").select(*live.columns)
    live_after = live.join(F.broadcast(doomed), key, "left_anti").select(*live.columns)
    return PassResult(surplus=s, aged=a, appended=appended, deleted=deleted, live=live_after, archive=archive_after)


def deleted_in_one_pass(live: DataFrame, archive: DataFrame, policy: ArchivePolicy, as_of, caps: PassCaps) -> DataFrame:
    """Live rows that one capped pass deletes: found on a narrow, stored copy of the table, then fetched whole."""
    folder = work_dir(live.sparkSession, "capped-pass")
    live.select(policy.key, policy.group, policy.time_col).write.parquet(f"{folder}/live")
    rows, known = live.sparkSession.read.parquet(f"{folder}/live"), archive.select(policy.key, policy.archive_date_col)
    deleted = capped_pass(rows, known, replace(policy, null_columns={}), as_of, caps).deleted.select(policy.key)
    # At most max_deletes keys: a bound fixed by the cap.
    return live.join(F.broadcast(deleted), policy.key, "left_semi").select(*live.columns)


def keep_latest(
    df: DataFrame,
    group: str,
    time_col: str,
    key: str,
    keep: int,
    exempt: Exemption | None = None,
    only: Exemption | None = None,
) -> Split:
    """Remove rows beyond each group's newest ``keep`` (the surplus).

    Groups in scope are non-NULL, not ``exempt`` and, if ``only`` is given,
    listed there. ``key`` must be unique. The kept set is computed with
    map-side limiting and joined back on the key, so a busy group is never
    ranked in one task.
    """
    g = F.col(group)
    scope = g.isNotNull()
    if exempt is not None:
        scope = scope & ~exempt.predicate(g)
    if only is not None:
        scope = scope & only.predicate(g)
    top = top_per_group(df.filter(scope), group, time_col, key, keep).select(key).withColumn("_ebb_top", F.lit(True))
    flagged = df.join(top, key, "left").withColumn("_ebb_surplus", scope & F.col("_ebb_top").isNull())
    cols = df.columns
    return Split(
        kept=flagged.filter(~F.col("_ebb_surplus")).select(*cols),
        removed=flagged.filter(F.col("_ebb_surplus")).select(*cols),
    )
