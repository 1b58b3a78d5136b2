"""Joins against lists of users."""

from __future__ import annotations

from pyspark.sql import DataFrame


def anti_join_users(clicks: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Drop every row of ``clicks`` whose ``key`` appears in ``users``.

    Adaptive execution broadcasts the users if their measured size allows it.
    """
    return clicks.join(users.select(key).distinct(), on=key, how="left_anti")
