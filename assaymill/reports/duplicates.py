"""Entity resolution for likely duplicate customer accounts that deduplication by ID misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from assaymill.functions.text import repaired_email
from assaymill.models.tables import Tables
from assaymill.operators.components import connected_components
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize


def cluster_by_address(accounts_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Cluster accounts that are directly or transitively linked by a shared ``address``.

    Each account is linked only to the lowest customer ID for each of its addresses, so a widely
    shared address produces one edge per account rather than one per pair.
    """
    account_addresses_df = materialize(
        lookup_join(
            addresses_df.dropna(), accounts_df, ["customer_id"], "left_semi"
        ).distinct()
    )
    min_ids_df = account_addresses_df.groupBy("address").agg(
        F.min("customer_id").alias("anchor")
    )
    edges_df = lookup_join(
        account_addresses_df, min_ids_df, ["address"], salt_by=["customer_id"]
    )
    components_df = connected_components(edges_df, "customer_id", "anchor").toDF(
        "customer_id", "cluster_id"
    )
    duplicate_counts_df = components_df.groupBy("cluster_id").agg(
        count("*").alias("followers")
    )
    address_counts_df = account_addresses_df.groupBy("customer_id").agg(
        count("*").alias("addresses")
    )
    members_df = (
        accounts_df.join(components_df, "customer_id", "left")
        .join(address_counts_df, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    return lookup_join(
        members_df, duplicate_counts_df, ["cluster_id"], "left"
    ).selectExpr(
        "customer_id",
        "cluster_id",
        "coalesce(followers, 0) + 1 AS cluster_size",
        "coalesce(addresses, 0) AS address_count",
    )


def duplicate_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each accepted customer to a cluster based on current and historical email addresses."""
    tables = Tables.open(spark, folder)
    accounts_df = materialize(tables.silver_customers.select("customer_id"))
    addresses_df = tables.bronze_customers.select(
        "customer_id", repaired_email("email").alias("address")
    )
    return cluster_by_address(accounts_df, addresses_df)
