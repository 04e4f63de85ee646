"""Helpers to materialise intermediate tables in shared storage and join results to input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import setting, get_work_folder
from tallyhouse.sources.files import resolve_hadoop_path

DOCUMENT_KEY_COLUMNS = ["doc", "version"]
MAX_ID = (1 << 63) - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so check page sizes from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a DataFrame as compressed Parquet so that it survives executor loss.

    ``folder`` defaults to a new directory in shared storage. Upstream shuffle files are cleaned up
    immediately, since they are never needed for recomputation.
    """
    spark = df.sparkSession
    folder = folder or get_work_folder(spark)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class ScratchTables:
    """Context manager for temporary Parquet tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame for use within this context."""
        folder = get_work_folder(self._spark)
        stored = store(df, folder)
        self._folders[stored] = folder
        return stored

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the given scratch tables without waiting for the context to exit."""
        for df in dfs:
            filesystem, folder = resolve_hadoop_path(self._spark, self._folders.pop(df))
            filesystem.delete(folder, True)


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def document_key(key: str, text: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``: the id (nulls sort last) and a hash of the text."""
    doc_id = F.coalesce(F.col(key).cast("long"), F.lit(MAX_ID))
    return [doc_id.alias("doc"), F.xxhash64(text).alias("version")]


def digest(column: Column | str) -> list[Column]:
    """Return a 128-bit hash as ``high`` and ``low`` columns, to avoid shuffling large values."""
    return [
        F.xxhash64(F.lit(1), column).alias("high"),
        F.xxhash64(F.lit(2), column).alias("low"),
    ]


def unique_column_name(df: DataFrame, name: str = "_found") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(
    df: DataFrame,
    results: DataFrame,
    on: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``df`` and add derived columns, avoiding ambiguous column names.

    ``on`` maps each join key in ``results`` to the matching expression on ``df``.
    ``build_columns`` receives the joined result as a struct, which is null for unmatched rows.
    """
    temp_col = unique_column_name(df)
    result = F.col(temp_col)
    join_conditions = [value == result[field] for field, value in on.items()]
    joined = df.join(
        results.select(F.struct("*").alias(temp_col)), join_conditions, "left"
    )
    return joined.withColumns(build_columns(result)).drop(temp_col)


def document_join_keys(key: str, text: str) -> dict[str, Column]:
    """Build the ``join_results`` key mapping for results keyed by ``DOCUMENT_KEY_COLUMNS``."""
    return dict(zip(DOCUMENT_KEY_COLUMNS, document_key(key, text)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row instead of per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_tiles(df: DataFrame, rounds: range = range(MAX_ID)) -> DataFrame:
    """Replicate each row to every ``tile`` (pair of blocks) that includes its ``block``.

    Any two rows in a group share a tile, and each tile holds at most two of the group's blocks.
    Blocks are paired round-robin over ``blocks`` rounds; ``rounds`` selects which ones to generate.
    """
    last_round = F.least(F.col("blocks"), F.lit(rounds.stop)) - 1
    round_no = F.explode(
        F.when(last_round >= rounds.start, F.sequence(F.lit(rounds.start), last_round))
    )
    partner = F.pmod(F.col("turn") - F.col("block"), "blocks")
    paired = df.withColumn("turn", round_no).withColumn("partner", partner)
    tile = F.least("block", "partner") * F.col("blocks") + F.greatest(
        "block", "partner"
    )
    is_diagonal = F.col("block") == F.col("partner")
    return paired.withColumns({"tile": tile, "diagonal": is_diagonal}).drop(
        "turn", "partner", "blocks"
    )
