"""Which contact-form leads became accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.columns import strip_space


def lead_conversion(leads: DataFrame, signups: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per lead (lead_id, email, submitted_at): what became of the person who left it.

    A lead's sign-up is the earliest with the same email, compared without outer white space and
    ignoring case; one without a time comes last. status is `open` without a sign-up, `known` if the
    sign-up came before the lead, else `converted`, then with the full days that passed. paying says
    whether the sign-up's account is among `subscribers` (id).

    Sign-ups are reduced to one row per email before the join, so an email with many leads or many
    sign-ups never multiplies rows."""
    email = F.lower(strip_space("email"))
    order = F.struct(F.col("submitted_at").isNull().alias("undated"), "submitted_at", "id")
    first = (
        signups.select(email.alias("person"), order.alias("signup")).where("person <> ''")
        .groupBy("person").agg(F.min("signup").alias("signup"))
        .select("person", F.col("signup.id").alias("signup_id"), F.col("signup.submitted_at").alias("signed_up"))
    )
    paying = subscribers.select(F.col("id").alias("signup_id"), F.lit(True).alias("paying")).distinct()
    status = F.when(F.col("signup_id").isNull(), "open").when(F.col("signed_up") < F.col("submitted_at"), "known").otherwise("converted")
    seconds = F.unix_micros("signed_up") - F.unix_micros("submitted_at")
    return (
        leads.select("lead_id", "submitted_at", email.alias("person"))
        .join(first.join(paying, "signup_id", "left"), "person", "left")
        .withColumn("status", status)
        .select(
            "lead_id", "status", "signup_id",
            F.when(F.col("status") == "converted", F.floor(seconds / 86_400_000_000)).cast("long").alias("days"),
            F.coalesce("paying", F.lit(False)).alias("paying"),
        )
    )


# DuckDB reference SQL over tables `leads`, `signups` and `subscribers`.
LEAD_CONVERSION_SQL = r"""
WITH s AS (SELECT id, submitted_at, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS person FROM signups),
f AS (SELECT * FROM s WHERE person <> ''
      QUALIFY row_number() OVER (PARTITION BY person ORDER BY submitted_at NULLS LAST, id) = 1),
j AS (SELECT l.lead_id, f.id AS signup_id, l.submitted_at AS asked, f.submitted_at AS joined
      FROM leads l LEFT JOIN f ON lower(regexp_replace(l.email, '^\s+|\s+$', '', 'g')) = f.person)
SELECT lead_id, CASE WHEN signup_id IS NULL THEN 'open' WHEN joined < asked THEN 'known' ELSE 'converted' END AS status,
       signup_id, CASE WHEN signup_id IS NOT NULL AND NOT coalesce(joined < asked, false)
                       THEN (epoch_us(joined) - epoch_us(asked)) // 86400000000 END AS days,
       coalesce(signup_id IN (SELECT id FROM subscribers), false) AS paying
FROM j
"""
