"""Accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.operators.graph import connected_components
from clickwell.operators.staging import clean_profile_text


def linked_accounts(profiles: DataFrame) -> DataFrame:
    """Each ``user_id`` with its person, the smallest user_id of all accounts that share emails with it over any
    number of steps, and how many ``accounts`` that person has.

    ``profiles`` has ``user_id`` and ``email``, in any number of rows for a user.  Emails are equal regardless of case and outer spaces.
    """
    users = profiles.select("user_id").distinct()
    held = profiles.select("user_id", F.lower(clean_profile_text("email")).alias("email")).where("email IS NOT NULL").distinct()
    # One link to the email's first account is enough, however many accounts share it.
    first = held.groupBy("email").agg(F.min("user_id").alias("first"))
    persons = connected_components(held.join(first, "email").select("user_id", "first"))
    placed = users.join(persons.toDF("user_id", "person_id"), "user_id", "left").withColumn("person_id", F.coalesce("person_id", "user_id"))
    sizes = placed.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return placed.join(sizes, "person_id").select("user_id", "person_id", "accounts")
