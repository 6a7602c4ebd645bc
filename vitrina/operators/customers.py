"""Customer records: recognise one customer in many contact details.

Records that share a phone or an e-mail belong together, over any number of
steps. The links run between the contacts, not the records: a record with both a
phone and an e-mail ties the two, and equal ties are merged before they are
followed. A phone that thousands of records share is thus one node with few links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import strip_unicode
from vitrina.operators.components import smallest_reachable
from vitrina.operators.contacts import normalize_name, normalize_phone

MIN_PHONE_DIGITS = 9


def clean_records(records: DataFrame, country_prefix: str = "51") -> DataFrame:
    """One row per ``record_id`` with clean ``name, phone, email, address``; null where there is none."""
    filled = lambda text: F.when(F.length(text) > 0, text)
    phone = normalize_phone(F.col("customer_phone"), country_prefix)
    return records.dropDuplicates(["record_id"]).select(
        "record_id",
        "collected_at",
        filled(normalize_name(F.col("customer_name"))).alias("name"),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone).alias("phone"),
        filled(F.lower(strip_unicode(F.col("customer_email")))).alias("email"),
        filled(strip_unicode(F.col("customer_address"))).alias("address"),
    )


def with_customer(records: DataFrame) -> DataFrame:
    """Add ``customer_id``, the smallest ``record_id`` of the same customer, to clean records.

    A record with neither phone nor e-mail is a customer of its own.
    """
    phone, email = F.concat(F.lit("phone "), "phone"), F.concat(F.lit("email "), "email")
    contact = F.coalesce(phone, email)
    ties = records.where(F.col("phone").isNotNull() & F.col("email").isNotNull())
    roots = smallest_reachable(ties.select(phone.alias("a"), email.alias("b")))
    firsts = records.where(contact.isNotNull()).groupBy(contact.alias("node")).agg(F.min("record_id").alias("first_id"))
    rooted = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    customers = rooted.groupBy("root").agg(F.min("first_id").alias("customer_id"))
    known = rooted.join(customers, "root").select("node", "customer_id")
    return records.join(known, contact == known["node"], "left").select(
        *records.columns, F.coalesce("customer_id", "record_id").alias("customer_id")
    )


def latest_details(members: DataFrame) -> DataFrame:
    """One row per customer: its number of records and the latest of each detail."""
    when = F.struct("collected_at", "record_id")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), when)).alias(c) for c in ("name", "phone", "email", "address")]
    return members.groupBy("customer_id").agg(F.count(F.lit(1)).alias("record_count"), *latest)
