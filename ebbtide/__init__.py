"""ebbtide: retention jobs on Spark.

Archive, trim and purge tables by policy: keep each entity's newest rows,
move surplus or aged rows to archive tables, purge expired rows by age and
status, cascade deletions across related tables and report what each run
removed. Every operator is a lazy function from DataFrames to DataFrames, so
reading a result without writing it is a dry run; only the writers in
:mod:`ebbtide.sources.sinks` (and the ``run_*`` plans) change storage.
"""

from ebbtide.functions.calendar import Age, cutoff, run_date, run_timestamp
from ebbtide.operators.archive import ArchivePolicy, Exemption, PassCaps, archive_move, capped_pass, keep_latest
from ebbtide.operators.cascade import cascade_purge, derive_keys, removed_by_key, removed_counts
from ebbtide.operators.purge import TtlRule, budgeted_purge, drop_first_rows, ttl_purge
from ebbtide.operators.ranking import positions, rank_within_groups, recency_rank, top_per_group
from ebbtide.operators.split import Split, delete_by_keys, null_aware_anti_join, split_where, update_where
from ebbtide.sources.tables import Tables

__all__ = [
    "Age",
    "ArchivePolicy",
    "Exemption",
    "PassCaps",
    "Split",
    "Tables",
    "TtlRule",
    "archive_move",
    "budgeted_purge",
    "capped_pass",
    "cascade_purge",
    "cutoff",
    "delete_by_keys",
    "derive_keys",
    "drop_first_rows",
    "keep_latest",
    "null_aware_anti_join",
    "positions",
    "rank_within_groups",
    "recency_rank",
    "removed_by_key",
    "removed_counts",
    "run_date",
    "run_timestamp",
    "split_where",
    "top_per_group",
    "ttl_purge",
    "update_where",
]
__version__ = "0.1.0"
