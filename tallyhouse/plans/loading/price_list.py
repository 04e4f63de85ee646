"""Upsert incremental price updates into the stored price list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import read_date
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.sources.csv_files import CsvFile, CsvFileError, text_columns
from tallyhouse.sources.raw import PRICES
from tallyhouse.sources.warehouse import Warehouse

_UPDATE_COLUMNS = [*PRICES.required, "valid_from"]


def merge_price_file(
    warehouse: Warehouse, path: str, table: str = PRICES.name
) -> DataFrame:
    """Upsert a CSV of Brand, Price, Volume and Valid From, and return the updated price list.

    Records that are malformed or have an unparseable brand, price or date overwrite
    ``<table>_quarantine``, with a reject reason. On failure, both tables are left unchanged.
    """
    source = CsvFile.open(warehouse.spark, path)
    fields = dict(zip(map(str.lower, source.columns), text_columns(source.columns)))
    if missing := [name for name in _UPDATE_COLUMNS if name not in fields]:
        raise CsvFileError(source.file.path, f"the header lacks {', '.join(missing)}")
    reject_reason = (
        F.when(F.col("malformed"), "malformed")
        .when(PRICES.value("brand").isNull(), "bad_brand")
        .when(PRICES.value("price").isNull(), "bad_price")
        .when(read_date(F.col("valid_from")).isNull(), "bad_date")
    )
    incoming_df = (
        source.records()
        .select(
            "record",
            "malformed",
            *[fields[name].alias(name) for name in _UPDATE_COLUMNS],
        )
        .withColumn("reject_reason", reject_reason)
    )
    is_rejected = F.col("reject_reason").isNotNull()
    updates_df = incoming_df.filter(~is_rejected).withColumn(
        "valid_from", read_date(F.col("valid_from"))
    )
    quarantine_df = incoming_df.filter(is_rejected).select(
        F.lit(source.file.path).alias("source_path"),
        F.col("record").alias("rejected_record"),
        "reject_reason",
    )
    with warehouse.transaction() as transaction:
        merged_df = merge_prices(transaction.read(table), updates_df)
        transaction.replace_all(
            {table: merged_df, f"{table}_quarantine": quarantine_df}
        )
    return warehouse.read(table)


def merge_prices(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest update per raw brand string, replacing all existing rows for that key.

    Same-day ties go to the greatest price string, then volume string. An update never overwrites a
    price with a later ``valid_from``. ``outcome`` is 'kept', 'updated' or 'inserted' relative to
    the initial load, so the merge is idempotent. Extra stored columns are preserved, and are null
    in replaced rows.
    """
    target_df = stored_df.toDF(*map(str.lower, stored_df.columns))
    if "outcome" not in target_df.columns:
        target_df = target_df.withColumns(
            {"valid_from": F.lit(None).cast("date"), "outcome": F.lit("kept")}
        )
    prior_updates_df = target_df.dropna(subset=["valid_from"]).select(
        *_UPDATE_COLUMNS, F.lit(False)
    )
    candidates_df = updates_df.select(
        *_UPDATE_COLUMNS, F.lit(True).alias("is_new")
    ).union(prior_updates_df)
    latest_update = F.max(F.struct("valid_from", "is_new", "price", "volume")).alias(
        "newest"
    )
    latest_df = (
        candidates_df.groupBy("brand")
        .agg(latest_update)
        .select("brand", "newest.*")
        .drop("is_new")
    )
    initial_brands_df = (
        target_df.filter(F.col("outcome") != "inserted").groupBy("brand").count()
    )
    outcome = F.when(F.col("count").isNull(), "inserted").otherwise("updated")
    upserts_df = latest_df.join(initial_brands_df, "brand", "left").withColumn(
        "outcome", outcome
    )
    unchanged_df = join_aggregates(
        target_df, latest_df.select("brand"), "brand", how="anti"
    )
    return unchanged_df.unionByName(upserts_df.drop("count"), allowMissingColumns=True)
