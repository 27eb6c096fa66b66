"""Readers with declared schemas, the partition sink and the shared work folder."""

from feedlens.sources.sinks import overwrite_partition, overwrite_present_partitions, read_partitioned
from feedlens.sources.storage import shared_dir, run_dir
from feedlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "overwrite_partition", "overwrite_present_partitions", "read_partitioned", "read_table", "run_dir", "shared_dir"]
