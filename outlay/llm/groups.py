"""Joining rows with what was decided for their group, whatever the size of the groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than one in so many of all rows.
LARGE = 1000


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its ``size`` in rows.

    There can be at most LARGE large groups, so these are sent to all tasks and
    their rows stay where they are.  Only the rows of small groups move, and no
    task gets more than a thousandth of all rows for one key.  Both tables are read
    twice, so they should be stored ones.
    """
    limit = rows.count() // LARGE
    large = F.broadcast(groups.where(F.col(size) > limit))
    others = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(groups.where(F.col(size) <= limit), key))
