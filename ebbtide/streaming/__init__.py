"""Structured Streaming forms of the retention rules."""

from ebbtide.streaming.newest import newest_per_group_stream, read_newest, run_newest_per_group
from ebbtide.streaming.purge import run_purge_stream
from ebbtide.streaming.workdir import work_dir

__all__ = ["newest_per_group_stream", "read_newest", "run_newest_per_group", "run_purge_stream", "work_dir"]
