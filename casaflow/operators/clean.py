"""Cleaning steps: text trimming, category rules, fills, bounds and patches.

Every function takes and returns a DataFrame and adds no shuffle unless it
says so; statistics that a fill needs are computed as one global aggregate
row and applied as literals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casaflow import presets
from casaflow.functions import contains_any, first_number, trim_edges


def lookup(c: Column, mapping: dict) -> Column:
    """Value of ``mapping`` for ``c`` (exact match), null when absent."""
    items = list(mapping.items())
    if not items:
        return F.lit(None)
    expr = F.when(c == items[0][0], F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(c == key, F.lit(value))
    return expr


def recode(c: Column, mapping: dict) -> Column:
    """``c`` with the keys of ``mapping`` replaced by their values."""
    return F.coalesce(lookup(c, mapping), c) if mapping else c


def encode_levels(c: Column, levels) -> tuple[Column, Column]:
    """``(value, rank)``: values outside ``levels`` become null; rank is 1-based."""
    level_array = F.array(*[F.lit(v) for v in levels])
    kept = F.when(c.isin(*levels), c)
    rank = F.when(kept.isNotNull(), F.array_position(level_array, kept).cast("int"))
    return kept, rank


def trim_or_null(c: Column) -> Column:
    """Edge-trimmed text, with empty text as null."""
    t = trim_edges(c)
    return F.when(t != "", t)


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def trim_text_columns(df: DataFrame, columns=None, empty_to_null: bool = False) -> DataFrame:
    """Strip space, tab, CR and LF from both ends of every text column."""
    columns = columns if columns is not None else string_columns(df)
    fn = trim_or_null if empty_to_null else trim_edges
    return df.withColumns({c: fn(F.col(c)) for c in columns})


def normalize_layout_comfort(df: DataFrame, layout_levels=presets.LAYOUT_LEVELS,
                             layout_recode=presets.LAYOUT_RECODE, comfort_levels=presets.COMFORT_LEVELS,
                             layout_from_comfort=presets.LAYOUT_FROM_COMFORT,
                             comfort_from_layout=presets.COMFORT_FROM_LAYOUT) -> DataFrame:
    """Trim, recode, fill each of layout and comfort from the other, then encode levels.

    The order matters and is fixed: trim, recode, fill layout from comfort,
    fill comfort from the filled layout, encode. Applying it twice changes
    nothing.
    """
    comp = recode(trim_or_null(F.col("compartments")), layout_recode)
    comfort = trim_or_null(F.col("comfort"))
    df = df.withColumns({"compartments": comp, "comfort": comfort})
    df = df.withColumn("compartments", F.coalesce(F.col("compartments"), lookup(F.col("comfort"), layout_from_comfort)))
    df = df.withColumn("comfort", F.coalesce(F.col("comfort"), lookup(F.col("compartments"), comfort_from_layout)))
    comp_v, comp_r = encode_levels(F.col("compartments"), layout_levels)
    comf_v, comf_r = encode_levels(F.col("comfort"), comfort_levels)
    return df.withColumns({"compartments": comp_v, "compartments_rank": comp_r,
                           "comfort": comf_v, "comfort_rank": comf_r})


def central_title(title: Column, districts=presets.CENTRAL_DISTRICTS, exclude=presets.SEMICENTRAL) -> Column:
    """The lower-cased title names a central district and is not semi-central."""
    t = F.lower(title)
    return contains_any(t, districts) & ~t.contains(exclude)


def label_houses_by_keywords(df: DataFrame, label: str = presets.TYPE_HOUSE) -> DataFrame:
    """Type becomes a house where type and year are missing and the title is central."""
    rule = F.col("type").isNull() & F.col("construction_year").isNull() & F.coalesce(central_title(F.col("title")),
                                                                                     F.lit(False))
    return df.withColumn("type", F.when(rule, F.lit(label)).otherwise(F.col("type")))


def classify_building_type(df: DataFrame, recent_year: int = 1970) -> DataFrame:
    """Fill missing types with ordered rules; ``type_rule`` names the rule used.

    Rules, first match wins: a given type is kept; a year after
    ``recent_year`` means a block; a central title means a house; a title
    naming a block or a house; a penthouse is in a block.
    """
    t = F.lower(F.col("title"))
    rules = [
        (F.col("type").isNotNull(), F.col("type"), "given"),
        (F.col("construction_year") > recent_year, F.lit(presets.TYPE_BLOCK), "year"),
        (central_title(F.col("title")), F.lit(presets.TYPE_HOUSE), "centre"),
        (t.contains("bloc de apartamente"), F.lit(presets.TYPE_BLOCK), "title_block"),
        (t.contains("casa / vila"), F.lit(presets.TYPE_HOUSE), "title_house"),
        (t.contains("penthouse"), F.lit(presets.TYPE_BLOCK), "penthouse"),
    ]
    type_expr = reduce(lambda acc, r: acc.when(r[0], r[1]), rules[1:], F.when(rules[0][0], rules[0][1]))
    rule_expr = reduce(lambda acc, r: acc.when(r[0], F.lit(r[2])), rules[1:], F.when(rules[0][0], F.lit(rules[0][2])))
    return df.withColumns({"type": type_expr, "type_rule": rule_expr})


def keyword_title_filter(df: DataFrame, districts=presets.CENTRAL_DISTRICTS) -> DataFrame:
    """Rows whose title names a central district and is not semi-central."""
    return df.where(central_title(F.col("title"), districts))


def exclude_localities(df: DataFrame, words=presets.EXCLUDED_LOCALITIES, column: str = "website") -> DataFrame:
    """Rows whose URL is present and contains none of ``words`` (case-sensitive)."""
    return df.where(F.col(column).isNotNull() & ~contains_any(F.col(column), words))


def _bound(c: Column, op: str, bound) -> Column:
    return {"<": c < bound, "<=": c <= bound, ">": c > bound, ">=": c >= bound}[op]


def filter_bounds_keep_null(df: DataFrame, bounds=presets.PLAUSIBILITY_BOUNDS) -> DataFrame:
    """Rows meeting every bound, a missing value passing its bound."""
    cond = reduce(lambda a, b: a & b, [(_bound(F.col(c), op, k) | F.col(c).isNull()) for c, op, k in bounds])
    return df.where(cond)


def holdout_flag(df: DataFrame, columns=("price", "latitude")) -> DataFrame:
    """Adds ``holdout``: true when any of ``columns`` is missing."""
    return df.withColumn("holdout", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def with_height(df: DataFrame, dtype: str = "int") -> DataFrame:
    """Adds ``height``, the first number of the height code (``S+P+4E`` gives 4)."""
    return df.withColumn("height", first_number(F.col("height_code"), dtype))


def fill_constants(df: DataFrame, fills=presets.CONSTANT_FILLS) -> DataFrame:
    """Missing values of each column become its constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in fills.items()})


def global_medians(df: DataFrame, columns) -> dict:
    """Exact medians of ``columns`` over all rows."""
    from casaflow.operators.quantiles import column_quantiles

    return {c: q[0] for c, q in column_quantiles(df, columns, [0.5]).items()}


def fill_medians(df: DataFrame, columns=presets.MEDIAN_FILLS, medians: dict | None = None) -> DataFrame:
    """Missing values become the column's exact global median; columns become double."""
    medians = medians if medians is not None else global_medians(df, columns)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
                           for c in columns})


def fill_modes(df: DataFrame, columns) -> DataFrame:
    """Missing values become the column's most frequent value (ties: smallest).

    Rows are counted per value first, so no task gathers the values of a column.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (df.select(F.inline(entries)).where(F.col("value").isNotNull())
              .groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")))
    modes = dict(counts.groupBy("name").agg(F.min_by("value", F.struct(-F.col("n"), "value"))).collect())
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes.get(c)).cast(df.schema[c].dataType)) for c in columns})


def missing_count(columns) -> Column:
    """Number of null values among ``columns`` in the row."""
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns])


def drop_sparse_rows(df: DataFrame, max_missing: float = 0.3, columns=None) -> DataFrame:
    """Rows whose share of null columns is at most ``max_missing``; adds ``n_missing``."""
    columns = columns or df.columns
    out = df.withColumn("n_missing", missing_count(columns))
    return out.where(F.col("n_missing") / F.lit(len(columns)) <= max_missing)


def sparse_column_report(df: DataFrame, max_missing: float = 0.3, columns=None) -> DataFrame:
    """One row per column: share of nulls and whether the column is kept."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("_n"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns]))
        .alias("s"),
    )
    share = F.try_divide(F.col("s.n_null").cast("double"), F.col("_n").cast("double"))
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        share.alias("share_missing"),
        F.coalesce(share <= max_missing, F.lit(False)).alias("kept"),
    )


def drop_sparse_columns(df: DataFrame, max_missing: float = 0.3, columns=None) -> DataFrame:
    """``df`` without the columns that are more than ``max_missing`` null."""
    report = sparse_column_report(df, max_missing, columns).collect()
    return df.drop(*[r["column_name"] for r in report if not r["kept"]])


def usual_positions(h: DataFrame) -> DataFrame:
    """Per id, the (latitude, longitude) pair found in most of its rows; ties to the smaller pair.

    Pairs are counted with map-side aggregation, so a listing with very many
    rows adds only one row per distinct pair and map task to the shuffle.
    Output columns: id, usual_latitude, usual_longitude.
    """
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    counts = h.where(both).groupBy("id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "latitude", "longitude"))
                                    .alias("best"))
    return best.select("id", F.col("best.latitude").alias("usual_latitude"),
                       F.col("best.longitude").alias("usual_longitude"))
