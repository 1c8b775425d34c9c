"""Accounts: sign-up admission and validation, subscription tiers from billing webhooks,
paid subscribers and menu entitlements."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import blank
from lodestone.operators.admission import admit
from lodestone.operators.edits import Edited, apply_edits
from lodestone.operators.joins import entitlements
from lodestone.operators.quality import collect_errors, rule_checks
from lodestone.session import fresh_output_dir
from lodestone.sources.tables import scan_table

BASIC, PAID, ADMIN = 0, 1, 2

CHECKOUT_COMPLETED = "checkout.session.completed"
SUBSCRIPTION_DELETED = "customer.subscription.deleted"

# Registration form phone rule: optional `+`, then 10 or 11 ASCII digits, nothing else.
SIGNUP_PHONE = r"^\+?[0-9]{10,11}\z"


def tier_changes(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Each webhook event that can change a tier, as (seq, email, tier).

    Completed checkouts carry the email and set Paid; deleted subscriptions resolve their
    customer id to an email and set Basic. Other types, unknown customers and missing
    emails give no row. Repeated deliveries give repeated identical rows, which the
    last-event-wins aggregate ignores.
    """
    checkouts = events.where(
        (F.col("type") == CHECKOUT_COMPLETED) & F.col("customer_email").isNotNull()
    ).select("seq", F.col("customer_email").alias("email"), F.lit(PAID).alias("tier"))
    known = customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).select(
        "customer_id", "email"
    )
    deletions = (
        events.where(F.col("type") == SUBSCRIPTION_DELETED)
        .select("seq", "customer_id")
        .join(known, "customer_id")
        .select("seq", "email", F.lit(BASIC).alias("tier"))
    )
    return checkouts.unionByName(deletions)


def unique_account_emails(accounts: DataFrame) -> DataFrame:
    """(email, id) for emails held by exactly one account; events aimed at a shared email
    change nothing."""
    return (
        accounts.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("id"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def last_tier_per_email(changes: DataFrame) -> DataFrame:
    """The tier set by the largest seq per email. A max-by aggregate is order-independent,
    so arrival order, batching and retried copies do not matter."""
    return changes.groupBy("email").agg(
        F.max_by("tier", "seq").alias("tier"), F.max("seq").alias("last_seq")
    )


def subscription_tiers(signups: DataFrame, events: DataFrame, customers: DataFrame) -> DataFrame:
    """Every account (sign-up row) with its final tier: Basic unless billing events say
    otherwise, the applicable event with the largest seq winning."""
    accounts = signups.select("id", "email")
    per_email = last_tier_per_email(tier_changes(events, customers))
    per_account = unique_account_emails(accounts).join(per_email, "email").select("id", "tier")
    return accounts.join(per_account, "id", "left").select(
        "id", "email", F.coalesce(F.col("tier"), F.lit(BASIC)).cast("int").alias("tier_level")
    )


def active_subscribers(tiers: DataFrame) -> DataFrame:
    """Accounts on Paid or a higher tier."""
    return tiers.where(F.col("tier_level") >= PAID)


def account_entitlements(tiers: DataFrame, menu: DataFrame) -> DataFrame:
    """(id, section) for every menu entry whose access level is at most the account's tier."""
    return entitlements(tiers.select("id", "tier_level"), menu.select("section", "access_level")).select(
        "id", "section"
    )


def validate_signups(signups: DataFrame) -> DataFrame:
    """The registration form's checks, first failure reported: `phone` (shape), then
    `commodities` (a repeated or empty entry)."""
    phone_bad = F.col("phone_number").isNull() | ~F.col("phone_number").rlike(SIGNUP_PHONE)
    c = F.col("commodities")
    commodities_bad = c.isNotNull() & (
        (F.size(F.array_distinct(c)) != F.size(c)) | F.coalesce(F.array_contains(c, ""), F.lit(False))
    )
    error = F.when(phone_bad, F.lit("phone")).when(commodities_bad, F.lit("commodities"))
    return signups.select("id", error.isNull().alias("valid"), error.alias("error"))


def admit_signups(signups: DataFrame) -> DataFrame:
    """Decides which requests become accounts, as if they were taken one at a time in id order
    (see `lodestone.operators.admission`); accepted ones start at Basic."""
    return admit(signups).select("id", "accepted", "reason", F.when(F.col("accepted"), F.lit(BASIC)).cast("int").alias("tier_level"))


def register_batch(requests: DataFrame, store: str, batch: str) -> None:
    """Admits one batch of requests (id, email, username) against the accounts in the folder `store`
    and adds all decisions to it, in a folder named by `batch`; accepted ones are the new accounts. A
    batch that is there already is refused."""
    admitted = admit(requests, stored_accounts(requests.sparkSession, store))
    admitted.write.partitionBy("accepted").parquet(f"{store}/batch={batch}")


def _read_store(spark: SparkSession, store: str) -> DataFrame:
    columns = "id bigint, email string, username string, reason string, taken_by bigint, batch date, accepted boolean"
    return spark.read.schema(columns).parquet(store)


def stored_accounts(spark: SparkSession, store: str) -> DataFrame | None:
    """(id, email, username) of all registered accounts; None before the first batch. Only folders of
    accepted requests are read."""
    try:
        return _read_store(spark, store).where("accepted").select("id", "email", "username")
    except AnalysisException:
        return None


def register_signup_batches(signups: DataFrame, store: str) -> DataFrame:
    """Registers the sign-ups month by month of submitted_at (UTC), earliest first, and returns all
    decisions: id, batch (first day of the month), accepted, reason, taken_by. Cutting the same
    sequence of requests into other batches changes no decision."""
    months = signups.select(F.trunc("submitted_at", "month").alias("month")).distinct().orderBy("month").collect()
    for (month,) in months:
        # A range of times, unlike a test of the month, lets the scan skip other months' row groups.
        within = (F.col("submitted_at") >= F.lit(month)) & (F.col("submitted_at") < F.add_months(F.lit(month), 1))
        register_batch(signups.where(within), store, month.isoformat())
    return _read_store(signups.sparkSession, store).select("id", "batch", "accepted", "reason", "taken_by")


def subscription_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the account tier table and returns it as written."""
    tiers = subscription_tiers(
        scan_table(spark, root, "signups"),
        scan_table(spark, root, "billing_events"),
        scan_table(spark, root, "billing_customers"),
    )
    path = fresh_output_dir(spark, "account_tiers")
    tiers.write.parquet(path)
    return spark.read.parquet(path)


def active_subscribers_job(spark: SparkSession, root: str) -> DataFrame:
    return active_subscribers(
        subscription_tiers(
            scan_table(spark, root, "signups"),
            scan_table(spark, root, "billing_events"),
            scan_table(spark, root, "billing_customers"),
        )
    )


def validate_signups_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_signups(scan_table(spark, root, "signups"))


def admit_signups_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes accepted accounts and refused requests (with reasons); returns the decisions."""
    signups = scan_table(spark, root, "signups")
    out = fresh_output_dir(spark, "admitted_signups")
    admit_signups(signups).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    decisions.where("accepted").join(signups.drop("tier_level"), "id").write.parquet(f"{out}/accounts")
    decisions.where("NOT accepted").join(signups.drop("tier_level"), "id").write.parquet(f"{out}/refused")
    return decisions


# DuckDB reference SQL over the tables registered as views under their own names.
SUBSCRIPTION_TIERS_SQL = """
WITH changes AS (
  SELECT seq, customer_email AS email, 1 AS tier FROM billing_events
  WHERE type = 'checkout.session.completed' AND customer_email IS NOT NULL
  UNION ALL
  SELECT e.seq, c.email, 0 AS tier FROM billing_events e JOIN billing_customers c USING (customer_id)
  WHERE e.type = 'customer.subscription.deleted' AND c.email IS NOT NULL),
last AS (SELECT email, tier, row_number() OVER (PARTITION BY email ORDER BY seq DESC) AS k FROM changes),
owners AS (SELECT email, min(id) AS id FROM signups WHERE email IS NOT NULL GROUP BY email HAVING count(*) = 1)
SELECT s.id, s.email, coalesce(l.tier, 0)::INTEGER AS tier_level
FROM signups s
LEFT JOIN owners o ON o.id = s.id
LEFT JOIN last l ON l.email = o.email AND l.k = 1
"""

ACTIVE_SUBSCRIBERS_SQL = f"SELECT * FROM ({SUBSCRIPTION_TIERS_SQL}) WHERE tier_level >= 1"

VALIDATE_SIGNUPS_SQL = """
WITH c AS (
  SELECT id,
         CASE WHEN phone_number IS NULL OR NOT regexp_full_match(phone_number, '\\+?[0-9]{10,11}') THEN 'phone'
              WHEN len(list_distinct(commodities)) <> len(commodities) OR list_contains(commodities, '')
              THEN 'commodities' END AS error
  FROM signups)
SELECT id, error IS NULL AS valid, error FROM c
"""


ACCOUNT_FIELDS = ["username", "first_name", "last_name", "phone_number", "commodities", "tier_level"]


def register_signup_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Registers all sign-ups in monthly batches in a new store of accounts."""
    return register_signup_batches(scan_table(spark, root, "signups"), fresh_output_dir(spark, "registered_signups"))


def apply_account_edits(signups: DataFrame, edits: DataFrame) -> Edited:
    """Profile and tier edits (account_id, fields; null: not sent) applied to the accounts, which
    all start at Basic. An edit with a username that is blank or over 100 characters, a name over
    30, a phone number over 20 or an unknown tier is refused as a whole."""
    accounts = signups.withColumn("tier_level", F.lit(BASIC)).select("id", *ACCOUNT_FIELDS)
    checks = {
        "username": F.col("username").isNotNull() & (blank("username") | (F.length("username") > 100)),
        "first_name": F.length("first_name") > 30,
        "last_name": F.length("last_name") > 30,
        "phone_number": F.length("phone_number") > 20,
        "tier_level": ~F.col("tier_level").isin(BASIC, PAID, ADMIN),
    }
    return apply_edits(accounts, edits, "account_id", ACCOUNT_FIELDS, checks)


def apply_account_edits_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the edited accounts, the refused edits with reasons and the edits of unknown accounts."""
    edited = apply_account_edits(scan_table(spark, root, "signups"), scan_table(spark, root, "account_edits"))
    out = fresh_output_dir(spark, "account_edits")
    edited.rejected.write.parquet(f"{out}/rejected")
    edited.unknown.write.parquet(f"{out}/unknown")
    edited.table.write.parquet(f"{out}/accounts")
    return spark.read.parquet(f"{out}/accounts")


# What the account model asks of each field, in the order in which errors are listed.
ACCOUNT_RULES = [
    ("email", "required", None), ("username", "required", None), ("username", "max_length", 100), ("phone_number", "max_length", 20),
    ("first_name", "max_length", 30), ("last_name", "max_length", 30), ("country", "max_length", 100), ("state", "max_length", 100),
    ("tier_level", "choice", (BASIC, PAID, ADMIN)),
]


def validate_accounts(rows: DataFrame, partial: bool = False) -> DataFrame:
    """`rows` with `errors`, the list of (field, rule) that each breaks. In `partial` rows, which are edits,
    null means that a field was not sent."""
    return rows.withColumn("errors", collect_errors(rule_checks(rows.columns, ACCOUNT_RULES, partial)))


def validate_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Checks all sign-ups and submitted account edits. The rows of each table are written once, valid and
    invalid ones apart; returns the errors of the invalid ones."""
    out = fresh_output_dir(spark, "validated_accounts")
    invalid = []
    for table, key, partial in (("signups", "id", False), ("account_edits", "edit_id", True)):
        checked = validate_accounts(scan_table(spark, root, table), partial).withColumn("valid", F.size("errors") == 0)
        checked.write.partitionBy("valid").parquet(f"{out}/{table}")
        written = spark.read.schema(checked.schema).parquet(f"{out}/{table}")
        invalid.append(written.where("NOT valid").select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "errors"))
    return invalid[0].unionByName(invalid[1])


def subscription_growth(signups: DataFrame, events: DataFrame, customers: DataFrame) -> DataFrame:
    """Paid subscriptions started, ended and active at the end of each month with any change.

    A start or end is an event that changes its account's tier, in seq order; the month is that
    of the event's own time."""
    changes = (
        tier_changes(events, customers).distinct()
        .join(events.select("seq", "created").distinct(), "seq").join(unique_account_emails(signups.select("id", "email")), "email")
    )
    before = F.coalesce(F.lag("tier").over(Window.partitionBy("id").orderBy("seq")), F.lit(BASIC))
    moved = changes.withColumn("before", before).where(F.col("tier") != F.col("before"))
    monthly = moved.groupBy(F.trunc("created", "month").alias("month")).agg(
        F.count_if(F.col("tier") == PAID).alias("started"), F.count_if(F.col("tier") == BASIC).alias("ended")
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("active", F.sum(F.col("started") - F.col("ended")).over(so_far))


def subscription_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return subscription_growth(
        scan_table(spark, root, "signups"), scan_table(spark, root, "billing_events"), scan_table(spark, root, "billing_customers")
    )
