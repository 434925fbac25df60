"""Customer records that belong to one person, told by the identity numbers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.operators.components import connected_components
from levyrecon.operators.reconcile import in_scope_accounts


def same_person_customers(customer_bvn: DataFrame) -> DataFrame:
    """Each customer with its person: the least customer id linked to it, and how many there are.

    Customers are linked by a shared identity number, also through other customers. Numbers are
    compared without leading and trailing blanks; empty ones and the text NULL link nobody. Each
    holder of a number is tied to the number's least holder, which costs one row for each of them,
    however many share it.
    """
    number = F.trim("bvn")
    held = (
        customer_bvn.where("customer_id IS NOT NULL")
        .where((number != "") & (F.upper(number) != "NULL"))
        .select("customer_id", number.alias("number"))
        .distinct()
    )
    least = held.groupBy("number").agg(F.min("customer_id").alias("least"))
    ties = held.join(least, "number").select(F.col("customer_id").alias("a"), F.col("least").alias("b"))
    linked = connected_components(ties).select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))
    sizes = linked.groupBy("person_id").agg(F.count(F.lit(1)).alias("customers"))
    return (
        customer_bvn.select("customer_id")
        .distinct()
        .join(linked.join(sizes, "person_id"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("person_id", "customer_id").alias("person_id"),
            F.coalesce("customers", F.lit(1).cast("bigint")).alias("customers"),
        )
    )


def own_account_levies(
    detail: DataFrame, account_dim: DataFrame, persons: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Levy detail rows whose sender and receiver are one person.

    SAME_CUSTOMER where both accounts have the same customer, SHARED_IDENTITY where their
    customers differ but ``persons`` (see ``same_person_customers``) holds them for one person.
    """
    accounts = in_scope_accounts(account_dim, cfg)

    def owner(side: str, column: str) -> DataFrame:
        return accounts.select(F.col("account_no").alias(column), F.col("customer_id").alias(f"{side}_customer_id"))

    def person(side: str) -> DataFrame:
        return persons.select(F.col("customer_id").alias(f"{side}_customer_id"), F.col("person_id").alias(f"{side}_person_id"))

    rows = (
        detail.where(F.col("sender_account_number").isNotNull())
        .join(owner("sender", "sender_account_number"), "sender_account_number")
        .join(owner("receiver", "receiving_bank_account_number"), "receiving_bank_account_number")
        .join(person("sender"), "sender_customer_id", "left")
        .join(person("receiver"), "receiver_customer_id", "left")
    )
    relation = F.when(F.col("sender_customer_id") == F.col("receiver_customer_id"), "SAME_CUSTOMER").when(
        F.col("sender_person_id") == F.col("receiver_person_id"), "SHARED_IDENTITY"
    )
    return (
        rows.withColumn("relation", relation)
        .where(F.col("relation").isNotNull())
        .select(
            "week_date",
            "date_of_transaction",
            "tran_id",
            "part_tran_srl_num",
            "sender_account_number",
            "receiving_bank_account_number",
            "amount",
            "sender_customer_id",
            "receiver_customer_id",
            "relation",
        )
    )
