"""Audit name and ID inconsistencies: the summary groups by ID, but the reports group by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalise_name
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frequencies import value_counts
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.session import materialize
from tallyhouse.sources.raw import PURCHASES


def find_spelling_variants(purchases: DataFrame) -> DataFrame:
    """Find vendor names and descriptions that differ only in case, whitespace or Unicode form.

    Each spelling is returned with its line count and the most frequent variant as ``preferred``.
    """
    names_df = purchases.select(F.trim("vendorname").alias("vendorname"), "description")
    counts_df = value_counts(names_df, names_df.columns).toDF(
        "column_name", "spelling", "line_count"
    )
    spellings_df = materialize(
        counts_df.withColumn("fold", normalise_name(F.col("spelling")))
    )
    most_frequent = F.min(F.struct(-F.col("line_count"), "spelling"))["spelling"]
    preferred_df = (
        spellings_df.filter(F.col("fold") != "")
        .groupBy("column_name", "fold")
        .agg(F.count("*").alias("spellings"), most_frequent.alias("preferred"))
        .filter(F.col("spellings") > 1)
    )
    variants_df = join_aggregates(
        spellings_df, preferred_df, "column_name", "fold", how="inner"
    )
    return variants_df.select(*counts_df.columns, "preferred")


def group_linked_vendors(purchases: DataFrame) -> DataFrame:
    """Group vendor numbers that are transitively linked by shared or changed names.

    Each vendor gets its group's minimum vendor number, vendor count and name count. Vendors sharing
    a name link to the lowest number among them rather than pairwise, so edges never outnumber rows.
    """
    name = F.nullif(F.trim("vendorname"), F.lit("")).alias("name")
    names_df = purchases.select(PURCHASES.value("vendornumber"), name).dropna(
        subset=["vendornumber"]
    )
    names_df = materialize(names_df.distinct())
    min_vendors_df = (
        names_df.dropna().groupBy("name").agg(F.min("vendornumber").alias("holder"))
    )
    edges_df = join_aggregates(names_df, min_vendors_df, "name")

    components_df = connected_components(edges_df, "vendornumber", "holder").toDF(
        "vendornumber", "root"
    )
    name_count = F.count_if(F.col("holder") == F.col("vendornumber")).alias(
        "names_held"
    )
    members_df = materialize(
        edges_df.groupBy("vendornumber")
        .agg(name_count)
        .join(components_df, "vendornumber", "left")
        .withColumn("group_id", F.coalesce("root", "vendornumber"))
    )
    groups_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("names_held").alias("name_count")
    )
    return join_aggregates(members_df, groups_df, "group_id").select(
        "vendornumber", *groups_df.columns
    )
