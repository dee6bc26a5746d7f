"""People: the user ids that merges or a shared identity tie together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from clicktrail.operators.components import connected_components


def person_ids(users: DataFrame, migrations: DataFrame) -> DataFrame:
    """(user_id, person_id) for every id of both tables; person_id is the person's smallest id.

    Merges tie ids in either direction, and so does an equal identity text;
    NULL and empty identities tie nothing. The holders of an identity are tied
    to its smallest holder, so a shared one never makes pairs.
    """
    merges = migrations.where("from_user_id is not null and to_user_id is not null")
    held = users.where("user_id is not null and identity <> ''").select("identity", "user_id").distinct()
    smallest = held.groupBy("identity").agg(F.min("user_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = merges.select(F.col("from_user_id").alias("a"), F.col("to_user_id").alias("b")).unionByName(
        held.join(smallest, "identity").select(F.col("user_id").alias("a"), "b")
    )
    ids = users.select("user_id")
    for end in ("from_user_id", "to_user_id"):
        ids = ids.unionByName(migrations.select(F.col(end).alias("user_id")))
    roots = connected_components(links).select(F.col("node").alias("user_id"), "root")
    return ids.where("user_id is not null").distinct().join(roots, "user_id", "left").select(
        "user_id", F.coalesce("root", "user_id").alias("person_id")
    )


def people_dimension(users: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person with the number of ids, first join, last change, and latest known identity and email."""
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("user_ids"))
    # One row for each time first: ties go to the smallest text there.
    at_time = users.join(persons, "user_id").groupBy("person_id", "last_modified").agg(
        F.min("joindate").alias("joindate"), F.min("identity").alias("identity"), F.min("email").alias("email")
    )
    when = F.struct(F.col("last_modified").isNotNull(), "last_modified")
    latest = at_time.groupBy("person_id").agg(
        F.min("joindate").alias("joindate"),
        F.max("last_modified").alias("last_modified"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), when)).alias(c) for c in ("identity", "email")],
    )
    return sizes.join(latest, "person_id", "left").select(
        "person_id", "user_ids", "joindate", "last_modified", "identity", "email"
    )


#: For each table with rows of users: the column with their time, and the name under which its rows are counted.
USER_TABLES = {
    "all_events": ("time", "events"),
    "pageviews": ("time", "pageviews"),
    "sessions": ("time", "sessions"),
    "users": ("joindate", "users_rows"),
}


def last_seen_by_user(tables: dict[str, DataFrame]) -> DataFrame:
    """Per user id of USER_TABLES: its latest time in any of them, and its rows in each."""
    rows = None
    for name, (time_col, _) in USER_TABLES.items():
        part = tables[name].select("user_id", F.col(time_col).alias("seen"), F.lit(name).alias("table"))
        rows = part if rows is None else rows.unionByName(part)
    counts = [F.count_if(F.col("table") == name).alias(count) for name, (_, count) in USER_TABLES.items()]
    return rows.where("user_id is not null").groupBy("user_id").agg(F.max("seen").alias("last_seen"), *counts)


def persons_last_seen_before(seen: DataFrame, persons: DataFrame, before: dt.datetime) -> DataFrame:
    """One row per person whose latest time under any id lies before ``before``, with the ids and the rows in each table.

    ``seen`` is what last_seen_by_user returns and ``persons`` maps ids to
    persons; an id that it lacks is a person of its own. A person without any
    time is not returned.
    """
    counts = [count for _, count in USER_TABLES.values()]
    return (
        seen.join(persons, "user_id", "full")
        .groupBy(F.coalesce("person_id", "user_id").alias("person_id"))
        .agg(
            F.count("*").alias("user_ids"),
            F.max("last_seen").alias("last_seen"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        )
        .where(F.col("last_seen") < F.lit(before).cast("timestamp_ntz"))
    )


def without_users(table: DataFrame, erased: DataFrame) -> DataFrame:
    """A table's rows that name none of the erased user ids in any of its user columns. Rows without a user stay."""
    for column in user_columns(table):
        table = table.join(erased.select(F.col("user_id").alias(column)), column, "left_anti").select(*table.columns)
    return table


def user_columns(table: DataFrame) -> list[str]:
    """The columns of a source table that hold user ids."""
    return [c for c in ("user_id", "from_user_id", "to_user_id") if c in table.columns]
