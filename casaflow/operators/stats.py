"""Statistics: z-scores, outlier filters, numeric summaries and profiles.

Global statistics are one aggregate row computed with partial (map-side)
aggregation and brought to the driver as a handful of numbers; they are then
applied as literals. No step gathers a column into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def mean_sd(df: DataFrame, columns) -> dict:
    """``{column: (mean, sample sd)}`` over non-null values, one aggregate row."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def _usable(sd) -> bool:
    return sd is not None and sd == sd and sd != 0


def standardize(df: DataFrame, columns, prefix: str = "z_", stats: dict | None = None) -> DataFrame:
    """Adds ``z_<column>`` = (x - mean) / sd; null when x is null or sd is 0 or undefined."""
    stats = stats or mean_sd(df, columns)
    out = {}
    for c in columns:
        mean, sd = stats[c]
        out[prefix + c] = ((F.col(c) - F.lit(mean)) / F.lit(sd)) if _usable(sd) else F.lit(None).cast("double")
    return df.withColumns(out)


def zscore_condition(columns, stats: dict, bound: float = 3.0):
    """Every column with a usable deviation is non-null and within ``bound`` sds."""
    conds = []
    for c in columns:
        mean, sd = stats[c]
        if _usable(sd):
            z = (F.col(c) - F.lit(mean)) / F.lit(sd)
            conds.append(F.coalesce(z.between(-bound, bound), F.lit(False)))
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def zscore_filter(df: DataFrame, columns, bound: float = 3.0) -> DataFrame:
    """Rows within ``bound`` sample standard deviations on every usable column."""
    return df.where(zscore_condition(columns, mean_sd(df, columns), bound))


def iterative_zscore_filter(df: DataFrame, columns, bound: float = 3.0) -> tuple[DataFrame, int]:
    """Repeat the z-score filter until a pass drops no row.

    Each pass adds its bounds to the filter of the previous passes, so the
    plan stays a scan plus filters and needs no materialisation; one
    aggregate row per pass measures the rows that remain. Returns the
    remaining rows and the number of passes made, the last included.
    """
    current = df
    count = current.count()
    passes = 0
    while True:
        passes += 1
        stats = mean_sd(current, columns)
        nxt = current.where(zscore_condition(columns, stats, bound))
        n = nxt.count()
        if n == count:
            return current, passes
        current, count = nxt, n


def numeric_summary(df: DataFrame, columns=None) -> DataFrame:
    """Per numeric column: min, quartiles (linear interpolation), median, mean, max, nulls.

    Min, mean, max and null counts come from one aggregate; the quartiles
    from ``quantiles.column_quantiles``.
    """
    from casaflow.operators.quantiles import column_quantiles

    columns = columns or numeric_columns(df)
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.avg(x).alias(f"{c}__mean"), F.max(x).alias(f"{c}__max"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__na")]
    row = df.agg(*aggs).first()
    quarts = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    data = [(c, row[f"{c}__min"], quarts[c][0], quarts[c][1], row[f"{c}__mean"], quarts[c][2], row[f"{c}__max"],
             row[f"{c}__na"]) for c in columns]
    return df.sparkSession.createDataFrame(
        data, "column_name string, min double, q1 double, median double, mean double, q3 double, max double, "
              "n_missing bigint")


def missing_value_counts(df: DataFrame, columns=None) -> DataFrame:
    """Per column: row count, null count and null share."""
    columns = columns or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in columns])
    return wide.select(F.col("_n").alias("n_rows"), F.inline(rows)).select(
        "column_name", "n_rows", "n_missing",
        F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows").cast("double")).alias("share"),
    )


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "double"
    if isinstance(dt, T.DateType):
        return "date"
    return dt.simpleString()


def _as_text(c: str, dt: T.DataType):
    if isinstance(dt, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        # Whole numbers up to 1e16 are written out in full ('10000000.0'), as
        # the shortest round-trip form does; Spark's own cast would give '1.0E7'.
        x = F.col(c)
        whole = (F.abs(x) >= 1e7) & (F.abs(x) < 1e16) & (x == F.floor(x))
        return F.when(whole, F.concat(x.cast("bigint").cast("string"), F.lit(".0"))).otherwise(x.cast("string"))
    return F.col(c).cast("string")


def table_profile(df: DataFrame, n_samples: int = 3) -> DataFrame:
    """Per column: type, rows, distinct and missing counts, smallest sample values.

    Values are stacked into one long table of (column, sort key, text) so a
    single distinct-aggregation serves all columns; the smallest distinct
    values per column come from a rank filter, which Spark evaluates as a
    per-task top-k before its shuffle.
    """
    fields = df.schema.fields
    order = {f.name: i + 1 for i, f in enumerate(fields)}
    entries = []
    for f in fields:
        is_num = isinstance(f.dataType, NUMERIC_TYPES)
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            (F.col(f.name).cast("double") if is_num else F.lit(None).cast("double")).alias("k_num"),
            (F.col(f.name).cast("date") if isinstance(f.dataType, T.DateType) else F.lit(None).cast("date"))
            .alias("k_date"),
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("string")).alias("k_str"),
            _as_text(f.name, f.dataType).alias("text"),
        ))
    long = df.select(F.inline(F.array(*entries))).where(F.col("text").isNotNull())
    distinct_vals = long.distinct()
    n_distinct = distinct_vals.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    w = Window.partitionBy("column_name").orderBy("k_num", "k_date", "k_str")
    samples = (
        distinct_vals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n_samples)
        .groupBy("column_name")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", "text"))), lambda s: s["text"]).alias("samples"))
    )
    counts = missing_value_counts(df).select("column_name", "n_rows", "n_missing")
    meta = df.sparkSession.createDataFrame(
        [(f.name, order[f.name], _type_name(f.dataType)) for f in fields],
        "column_name string, position int, data_type string",
    )
    return (
        meta.join(counts, "column_name")
        .join(n_distinct, "column_name", "left")
        .join(samples, "column_name", "left")
        .select(
            "column_name", "position", "data_type", "n_rows",
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
            "n_missing",
            F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"),
        )
    )


def category_counts(df: DataFrame, columns) -> DataFrame:
    """Rows per (column, level), the missing group included, with the level's rank.

    ``columns`` maps a column name to its rank column.
    """
    parts = [
        df.groupBy(F.col(c).alias("value"), F.col(r).alias("level_rank")).count()
        .select(F.lit(c).alias("column_name"), "value", F.col("level_rank").cast("int"), F.col("count").alias("n"))
        for c, r in columns.items()
    ]
    return reduce(DataFrame.unionByName, parts)
