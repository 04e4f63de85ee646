"""A fixed set of named numeric series from one DataFrame, used as input to statistics operators.

A series is a column, or the subset of a column that belongs to a known group. All series are
aggregated in a single scan. The caller defines them, so their count does not grow with the data and
a few statistics per series can be collected and used as literals in the next scan, avoiding a join.

Integers and decimals of up to 18 digits are stored as unscaled longs, such as cents. This keeps
comparisons with bin edges and outlier bounds exact at the speed of 64-bit integers. If any column
has another type, all are cast to double.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
)

SERIES, VALUE = "series", "value"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the DataFrame's numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def collect_by_series(stats_df: DataFrame) -> dict[int, Row]:
    """Collect a DataFrame with one row per series into a dict keyed by series ID."""
    return {row[SERIES]: row for row in stats_df.collect()}


@dataclass(frozen=True)
class Series:
    """Numeric series in long format: ``rows`` holds a series ID and a non-null, non-NaN value.

    ``labels`` gives each series' names and ``places`` its decimal scale, indexed by series ID.
    """

    rows: DataFrame
    labels: Mapping[str, Sequence[str]]
    places: Sequence[int]

    @classmethod
    def of_columns(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> Series:
        """Create one series per column (default: all numeric ones), labelled ``column_name``."""
        names = numeric_columns(df) if columns is None else columns
        values, scales = _encode_values(df, names)
        return cls(_unpivot(df, values, keep), {"column_name": names}, scales)

    @classmethod
    def of_scopes(cls, df: DataFrame, scopes: Mapping[str, Column]) -> Series:
        """Create one series per numeric column and ``scope`` (a named row filter)."""
        names = numeric_columns(df)
        values, scales = _encode_values(df, names)
        flagged_df = df.select(F.array(*values), F.array(*scopes.values())).toDF(
            "values", "within"
        )
        scoped_values = [
            F.when(F.col("within")[scope_index], F.col("values")[column_index])
            for scope_index in range(len(scopes))
            for column_index in range(len(names))
        ]
        labels = {
            "scope": [s for s in scopes for _ in names],
            "column_name": names * len(scopes),
        }
        return cls(_unpivot(flagged_df, scoped_values), labels, scales * len(scopes))

    @classmethod
    def of_groups(
        cls,
        df: DataFrame,
        column: str,
        by: str,
        groups: Sequence[str],
        keep: Sequence[str] = (),
    ) -> Series:
        """Create one series of ``column`` values for each of the given groups."""
        (value,), scales = _encode_values(df, [column])
        series_id = F.array_position(F.lit(list(groups)), F.col(by)).cast("int") - 1
        # The generator blocks predicate pushdown, so the filters do not recompute group and value.
        pair = F.struct(series_id.alias(SERIES), value.alias(VALUE))
        series_df = df.select(F.inline(F.array(pair)), *keep).filter(F.col(SERIES) >= 0)
        return cls(series_df.dropna(subset=[VALUE]), {by: groups}, scales * len(groups))

    def __len__(self) -> int:
        return len(self.places)

    @property
    def value_type(self) -> DataType:
        return self.rows.schema[VALUE].dataType

    @property
    def is_exact(self) -> bool:
        """Whether the values are unscaled longs, which can be compared exactly."""
        return self.value_type == LongType()

    @cached_property
    def spreads(self) -> dict[int, Row]:
        """Size, minimum, maximum, mean and ``std`` per series, computed once for all operators."""
        agg_funcs = {
            "minimum": F.min,
            "maximum": F.max,
            "mean": F.avg,
            "std": F.stddev_samp,
        }
        value_aggs = {name: agg_func(VALUE) for name, agg_func in agg_funcs.items()}
        return collect_by_series(self.aggregate(size=F.count("*"), **value_aggs))

    def aggregate(self, **aggs: Column) -> DataFrame:
        """Return one row of named aggregates for each non-empty series."""
        return self.rows.groupBy(SERIES).agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )

    def constant(self, values: Mapping[int, object], data_type: DataType) -> Column:
        """Return a column that looks up a numeric literal by series ID, or null if it has none."""
        literals = [
            f"'{values[i]}'" if i in values else "null" for i in range(len(self))
        ]
        array_sql = (
            f"cast(array({', '.join(literals)}) as array<{data_type.simpleString()}>)"
        )
        return F.expr(array_sql)[F.col(SERIES)]

    def as_double(self, unscaled: Column) -> Column:
        """Convert an unscaled value to a double in the units of the source column."""
        divisors = {series_id: 10**scale for series_id, scale in enumerate(self.places)}
        return unscaled.cast("double") / self.constant(divisors, DoubleType())

    def as_original(self, unscaled: Column) -> Column:
        """Like ``as_double``, but return an unrounded decimal if the series is exact."""
        max_scale = max(self.places, default=0)
        if max_scale == 0:
            return unscaled
        factors = {
            series_id: Decimal(10) ** -scale
            for series_id, scale in enumerate(self.places)
        }
        return unscaled * self.constant(factors, DecimalType(max_scale + 1, max_scale))

    def numbers(self, series_ids: Iterable[int] | None = None) -> DataFrame:
        """Return one row per series ID, even for empty series, filtered to ``series_ids`` if set."""
        ids_df = self.rows.sparkSession.range(len(self), numPartitions=1)
        selected_df = (
            ids_df
            if series_ids is None
            else ids_df.filter(F.col("id").isin(list(series_ids)))
        )
        return selected_df.select(F.col("id").cast("int").alias(SERIES))

    def labelled(self, result_df: DataFrame) -> DataFrame:
        """Replace the series ID with its label columns, placed first."""
        label_cols = [
            F.lit(list(values))[F.col(SERIES)].alias(n)
            for n, values in self.labels.items()
        ]
        return result_df.select(*label_cols, "*").drop(SERIES)


def _encode_values(
    df: DataFrame, names: Sequence[str]
) -> tuple[list[Column], list[int]]:
    """Encode columns as unscaled longs, or else doubles, and return them with their scales."""
    scales = [_exact_scale(df.schema[name].dataType) for name in names]
    if None in scales:
        return [F.col(name).cast("double") for name in names], [0] * len(names)
    return [
        (F.col(name) * 10**scale).cast("long") for name, scale in zip(names, scales)
    ], scales


def _exact_scale(data_type: DataType) -> int | None:
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return data_type.scale
    return 0 if isinstance(data_type, IntegralType) else None


def _unpivot(
    df: DataFrame, values: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    unpivoted_df = df.select(F.posexplode(F.array(*values)).alias(SERIES, VALUE), *keep)
    return unpivoted_df.dropna(subset=[VALUE])
