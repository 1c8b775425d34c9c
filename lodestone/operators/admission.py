"""Admitting requests for accounts, none of which may share its email or its username with another.

Requests count in id order, as if taken one at a time: a request is refused for a missing email or
username, else for an email or username that an account has by then. A refused request takes nothing.

The accepted ones are found in rounds. A request that is the first open one for both its email and its
username is accepted, and the open ones that share either with it are refused. The first round settles all that
conflict with none, each later one the heads of all remaining chains of conflicts at once. So the number
of rounds follows the longest chain in which every request hinges on the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.session import pinned


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _holders(accounts: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """(key, id of the account that has it) for the keys of the requests. The requests are the small
    side, so the stored accounts need no shuffle while a batch fits a broadcast."""
    return accounts.join(requests.select(key).distinct(), key, "left_semi").select(key, F.col("id").alias(f"_{key}_held"))


def admit(requests: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Decides on `requests` (id, email, username), given the `accounts` (same columns) that exist.

    One row per request: its columns, accepted, reason (`required`, `email_taken` or `username_taken`;
    null if accepted) and taken_by, the id of the account that has the email or username named by the
    reason."""
    known = requests.select("id", "email", "username")
    named = ~_missing(F.col("email")) & ~_missing(F.col("username"))
    if accounts is None:
        no_one = F.lit(None).cast("long")
        known = known.withColumns({"_email_held": no_one, "_username_held": no_one})
    else:
        known = pinned(known.join(_holders(accounts, known, "email"), "email", "left").join(_holders(accounts, known, "username"), "username", "left"))
    accepted = _first_come(known.where(named & F.col("_email_held").isNull() & F.col("_username_held").isNull()))
    decided = known.join(accepted.select("email", F.col("id").alias("_email_owner")), "email", "left").join(
        accepted.select("username", F.col("id").alias("_username_owner")), "username", "left"
    )
    taken = {k: F.coalesce(f"_{k}_held", F.when(F.col(f"_{k}_owner") < F.col("id"), F.col(f"_{k}_owner"))) for k in ("email", "username")}
    reason = (
        F.when(~named, F.lit("required"))
        .when(F.col("_email_owner") == F.col("id"), F.lit(None).cast("string"))
        .when(taken["email"].isNotNull(), F.lit("email_taken"))
        .otherwise(F.lit("username_taken"))
    )
    by = F.when(F.col("reason") == "email_taken", taken["email"]).when(F.col("reason") == "username_taken", taken["username"])
    return decided.withColumn("reason", reason).select(
        "id", "email", "username", F.col("reason").isNull().alias("accepted"), "reason", by.alias("taken_by")
    )


def _first_come(open_set: DataFrame) -> DataFrame:
    """The requests that are accepted when only they compete, with id, email and username."""
    rounds = []
    while not rounds or not open_set.isEmpty():
        if rounds:
            open_set = pinned(open_set)
        low_e = open_set.groupBy("email").agg(F.min("id").alias("_le"))
        low_u = open_set.groupBy("username").agg(F.min("id").alias("_lu"))
        first = (F.col("id") == F.col("_le")) & (F.col("id") == F.col("_lu"))
        ranked = pinned(open_set.join(low_e, "email").join(low_u, "username").select("id", "email", "username", first.alias("_first")))
        won = ranked.where("_first").drop("_first")
        rounds.append(won)
        open_set = (
            ranked.where("NOT _first").drop("_first")
            .join(won.select("email"), "email", "left_anti").join(won.select("username"), "username", "left_anti")
        )
    return reduce(DataFrame.unionByName, rounds)
