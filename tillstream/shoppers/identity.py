"""Identity resolution for households and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillstream.operators.graph import connected_components
from tillstream.operators.joins import LookupTable
from tillstream.sources.storage import materialize


def resolve_identity_groups(calls: DataFrame) -> DataFrame:
    """Group logins linked through shared terminals, using the smallest login as ``group_id``."""
    login_terminals = (
        calls.filter(col("login").isNotNull()).select("login", "terminal_id").distinct()
    )
    login_terminals = materialize(login_terminals, "logins")
    # Linking a terminal's logins to one hub gives the same components as linking every pair.
    terminal_links = login_terminals.filter(
        col("terminal_id").isNotNull()
    ).withColumnRenamed("login", "source")
    hubs = terminal_links.groupBy("terminal_id").agg(F.min("source").alias("target"))
    edges = LookupTable.store(hubs, "hubs").join_to(terminal_links, ["terminal_id"])
    components = connected_components(edges).withColumnRenamed("node", "login")

    logins = (
        login_terminals.select("login").distinct().join(components, "login", "left")
    )
    members = logins.select("login", coalesce("component", "login").alias("component"))
    members = materialize(members, "groups")
    groups = members.groupBy("component").agg(
        F.min("login").alias("group_id"), count("*").alias("group_size")
    )
    return (
        LookupTable.store(groups, "group-sizes")
        .join_to(members, ["component"])
        .drop("component")
    )
