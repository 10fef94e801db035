"""Customers behind the contacts of options and appointments.

People type their e-mail and phone in different ways and share them: a family has one
phone, and a store enters its own mailbox. Contacts are therefore compared cleaned, and a
contact seen with many different partners (e-mails with phones, phones with e-mails) is
*shared*: it says nothing about who somebody is and links nothing. Rows that have an
unshared contact in common, directly or through other rows, belong to one customer, named
by the smallest such e-mail or, without any, by the smallest phone.

``assign_customers`` writes every row of both tables with its customer and sets the rows
without an unshared contact aside. The reports read those rows:

* ``customer_master``: how each customer first came, what they were quoted and ordered;
* ``store_switching``: in which store customers order after another one's quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.casts import cast_float, utc_date
from touchline.functions.keys import clean_email_key, clean_phone_key, spread_nulls
from touchline.operators.components import connected_components
from touchline.plans.attribution import DEFAULT_SINCE
from touchline.session import scratch_path
from touchline.sources.tables import quoted_since, read_quote_options, read_web_appointments

MAX_PARTNERS = 5
CUSTOMER = ["kind", "contact"]
# Earlier quote dates stand for unknown ones.
FIRST_REAL_DAY = "2000-01-01"


def _contact(kind: str, value: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"))


def contact_customers(pairs: DataFrame, max_partners: int = MAX_PARTNERS) -> DataFrame:
    """``id`` and ``component`` (structs of kind and value): every unshared contact with the
    contact that names its customer. ``pairs`` holds distinct cleaned ``email, phone``."""

    def unshared(column: str, partner: str) -> DataFrame:
        partners = pairs.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(partner).alias("_partners"))
        return partners.where(F.col("_partners") <= max_partners).select(_contact(column, column).alias("id"))

    # Pairs with a shared contact find no vertex for it, so they link nothing.
    links = pairs.dropna().select(_contact("email", "email").alias("src"), _contact("phone", "phone").alias("dst"))
    return connected_components(unshared("email", "phone").unionByName(unshared("phone", "email")), links)


def _with_customer(rows: DataFrame, customers: DataFrame, shared: DataFrame, email: str, phone: str) -> DataFrame:
    """``rows`` with ``kind`` and ``contact`` of their customer, null without one. An unshared
    e-mail tells the customer, else the phone does. ``shared`` (the shared ``email``) is
    small, so that whole rows move once, to the one contact that counts."""
    keyed = rows.withColumn("_email", spread_nulls(clean_email_key(email), "updated_at"))
    keyed = keyed.join(shared.select(F.col("email").alias("_shared")), F.col("_email") == F.col("_shared"), "left")
    by_email = clean_email_key(email).isNotNull() & F.col("_shared").isNull()
    keyed = keyed.select(
        *rows.columns,
        F.when(by_email, "email").otherwise("phone").alias("_kind"),
        F.when(by_email, F.col("_email")).otherwise(spread_nulls(clean_phone_key(phone), "updated_at")).alias("_value"),
    )
    named = customers.select(F.col("id.kind").alias("_c_kind"), F.col("id.value").alias("_c_value"), F.col("component.kind").alias("kind"), F.col("component.value").alias("contact"))
    found = keyed.join(named, (F.col("_kind") == F.col("_c_kind")) & (F.col("_value") == F.col("_c_value")), "left")
    return found.select(*rows.columns, "kind", "contact")


def assign_customers(quote_options: DataFrame, web_appointments: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The option rows and the appointment rows that have a customer, with its ``kind`` and
    ``contact``. Below ``folder``, ``options`` and ``appointments`` hold all rows: those with
    a customer under ``known=1``, those set aside under ``known=0``."""
    spark = quote_options.sparkSession
    contacts = quote_options.select(clean_email_key("e_mail").alias("email"), clean_phone_key("telephone1").alias("phone"))
    contacts = contacts.unionByName(web_appointments.select(clean_email_key("email").alias("email"), clean_phone_key("phone").alias("phone")))
    contacts.distinct().write.parquet(f"{folder}/contacts")
    pairs = spark.read.parquet(f"{folder}/contacts")
    customers = contact_customers(pairs)
    partners = pairs.dropna().groupBy("email").agg(F.count("phone").alias("_partners"))
    partners.where(F.col("_partners") > MAX_PARTNERS).select("email").write.parquet(f"{folder}/shared-emails")
    shared = spark.read.parquet(f"{folder}/shared-emails")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("known", F.col("contact").isNotNull().cast("int"))
        rows.write.partitionBy("known").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}").where("known = 1").drop("known")

    return (
        written("options", _with_customer(quote_options, customers, shared, "e_mail", "telephone1")),
        written("appointments", _with_customer(web_appointments, customers, shared, "email", "phone")),
    )


def _revenue() -> Column:
    return F.coalesce(cast_float("order_revenue").cast("double"), F.lit(0.0))


def customer_master(options: DataFrame, appointments: DataFrame) -> DataFrame:
    """One row per customer, from the rows of ``assign_customers``. An option is a store and
    reference; it is ordered when one of the customer's rows has an order date. Exact
    repeats of a row give their revenue once."""
    quoted, ordered = utc_date("first_quote_at"), F.col("first_order_at").isNotNull()
    by_option = (
        # Dealt by option, repeats meet as well, and whole rows move once.
        options.repartition(*CUSTOMER, "store_file", "option_ref")
        .distinct()
        .groupBy(*CUSTOMER, "store_file", "option_ref")
        .agg(
            F.max(ordered.cast("long")).alias("_ordered"),
            F.sum(F.when(ordered, _revenue()).otherwise(0.0)).alias("_revenue"),
            F.min(F.when(quoted >= F.lit(FIRST_REAL_DAY).cast("date"), quoted)).alias("_quoted"),
        )
    )
    # Both tables in one form, so that a single aggregation brings them together.
    from_options = by_option.select(*CUSTOMER, F.lit(0).alias("_appointment"), F.lit(1).alias("_option"), "_ordered", "_revenue", "_quoted", F.lit(None).cast("date").alias("_met"))
    by_appointment = appointments.groupBy(*CUSTOMER, "appt_id").agg(F.min(utc_date("appt_at")).alias("_met"))
    from_appointments = by_appointment.select(
        *CUSTOMER,
        F.col("appt_id").isNotNull().cast("int").alias("_appointment"),
        F.lit(0).alias("_option"),
        F.lit(0).cast("long").alias("_ordered"),
        F.lit(0.0).alias("_revenue"),
        F.lit(None).cast("date").alias("_quoted"),
        "_met",
    )
    sums = from_options.unionByName(from_appointments).groupBy(*CUSTOMER).agg(
        F.sum("_appointment").alias("n_appointments"),
        F.sum("_option").alias("n_options"),
        F.sum("_ordered").alias("n_orders"),
        F.sum("_revenue").alias("revenue"),
        F.min("_quoted").alias("_quoted"),
        F.min("_met").alias("_met"),
    )
    first = F.least("_quoted", "_met")
    channel = F.when(F.col("_met") == first, "web").when(first.isNotNull(), "store")
    return sums.select(*CUSTOMER, first.alias("first_date"), channel.alias("first_channel"), "n_appointments", "n_options", "n_orders", "revenue")


def store_switching(options: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """``quote_store, order_store, n_customers, revenue``: how many customers quoted in one
    store since the cutoff ordered in the other (or the same) from the day of their first
    quote on, and for how much. Those who ordered nowhere have a null ``order_store``.

    Orders are first summed per customer, store and day, so that the stores of a customer
    meet days and not rows."""
    quoted = utc_date("first_quote_at")
    rows = quoted_since(options, since).where(F.col("store_file").isNotNull()).distinct()
    store = F.upper(F.regexp_replace("store_file", r"(?U)^\s+|\s+$", ""))
    starts = rows.groupBy(*CUSTOMER, store.alias("quote_store")).agg(F.min(quoted).alias("_start"))
    orders = (
        rows.where(F.col("first_order_at").isNotNull())
        .groupBy(F.col("kind").alias("_kind"), F.col("contact").alias("_contact"), store.alias("order_store"), utc_date("first_order_at").alias("_day"))
        .agg(F.sum(_revenue()).alias("_revenue"))
    )
    follows = (F.col("kind") == F.col("_kind")) & (F.col("contact") == F.col("_contact")) & (F.col("_day") >= F.col("_start"))
    moves = starts.join(orders, follows, "left").groupBy(*CUSTOMER, "quote_store", "order_store").agg(F.sum("_revenue").alias("_revenue"))
    return moves.groupBy("quote_store", "order_store").agg(F.count(F.lit(1)).alias("n_customers"), F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"))


# Queries over a table folder, each taking (spark, location).


def _assigned(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    return assign_customers(read_quote_options(spark, location), read_web_appointments(spark, location), scratch_path(spark, "customers"))


def customer_master_at(spark: SparkSession, location: str) -> DataFrame:
    return customer_master(*_assigned(spark, location))


def store_switching_at(spark: SparkSession, location: str) -> DataFrame:
    return store_switching(_assigned(spark, location)[0])
