"""Upsert of the streaming jobs' ``foreachBatch`` sinks, scoped to the parts a batch touches.

Each micro-batch is merged with the stored rows of only the parts it touches and published as their
new version. The merge keeps the greatest row by an ordering, so replaying a batch gives the same
table, and a stop during the write leaves the earlier version in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from paylens.session import materialize
from paylens.sources import versions


def merge_parts(updates: DataFrame, target_path: str, part: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``updates`` into the parts of ``target_path`` named by their column ``part``."""
    updates = materialize(updates, "stream-updates")
    stored = versions.read(updates.sparkSession, target_path, updates, part)
    versions.write_parts(combine(updates if stored is None else stored.unionByName(updates)), target_path, part)
