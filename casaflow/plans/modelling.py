"""Modelling jobs: asking-price prediction and coordinate imputation for held-out rows.

Both learn only from the history itself. Price prediction fits a Spark ML
random forest on the statistically cleaned rows; coordinate imputation uses
the listing's own position in other weeks, then the median position of its
URL locality, then the city-wide median.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.operators import clean as C
from casaflow.operators.joins import broadcast_if_small
from casaflow.plans.cleaning import imputed, statistical_clean
from casaflow.operators.quantiles import column_quantiles, grouped_quantiles
from casaflow.plans.history import apartment_history
from casaflow.plans.market import locality

PRICE_FEATURES = ["rooms", "usable_area", "built_area", "total_usable_area", "floor", "construction_year",
                  "bathrooms", "kitchens", "balconies", "garages", "parking_spots", "height", "compartments_rank",
                  "comfort_rank", "latitude", "longitude", "vat_flag"]


def _price_features(df: DataFrame) -> DataFrame:
    """Numeric feature columns with every null replaced, so the assembler sees complete rows."""
    df = df.withColumn("vat_flag", (F.col("vat") == "TVA").cast("double"))
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in PRICE_FEATURES})


def price_model(train: DataFrame, seed: int = 7, trees: int = 40, depth: int = 8):
    """A random forest of total price on the listing features."""
    assembler = VectorAssembler(inputCols=PRICE_FEATURES, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="total_price", numTrees=trees, maxDepth=depth,
                                   seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(_price_features(train))


def holdout_features(h: DataFrame) -> DataFrame:
    """Hold-out rows lacking a price, imputed and encoded like the cleaned rows, at known or predicted places."""
    filled = imputed(h)
    found = predicted_locations(filled).withColumns({"latitude": F.col("predicted_latitude"), "longitude": F.col("predicted_longitude")})
    known = filled.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    missing = known.unionByName(found.select(*filled.columns)).where(F.col("price").isNull())
    return C.normalize_layout_comfort(missing.drop("website"))


def price_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted total asking price for every history row that has no price."""
    h = apartment_history(spark, base_dir)
    train = statistical_clean(h)["cleaned"].where(F.col("total_price").isNotNull())
    model = price_model(train)
    target = holdout_features(h)
    scored = model.transform(_price_features(target))
    return scored.select("id", "snapshot_date", "source_file", F.col("prediction").alias("predicted_total_price"))


def location_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted coordinates for history rows lacking latitude or longitude, see ``predicted_locations``."""
    return predicted_locations(apartment_history(spark, base_dir)).select(
        "id", "snapshot_date", "source_file", "predicted_latitude", "predicted_longitude", "method")


def predicted_locations(h: DataFrame) -> DataFrame:
    """The rows of ``h`` that lack latitude or longitude, with predicted ones and the method used.

    Methods in order: ``own_weeks`` (the listing's most frequent position in
    other weeks), ``locality`` (median position of rows with the same URL
    locality), ``city`` (median of all positions).
    """
    h = h.withColumn("locality", locality(F.col("website")))
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    known = h.where(both)
    own = C.usual_positions(known).withColumnsRenamed({"usual_latitude": "own_lat", "usual_longitude": "own_lon"})
    placed = known.where(F.col("locality").isNotNull())
    by_loc = (grouped_quantiles(placed, "latitude", [0.5], ["locality"]).withColumnRenamed("q_0", "loc_lat")
              .join(grouped_quantiles(placed, "longitude", [0.5], ["locality"]).withColumnRenamed("q_0", "loc_lon"), "locality"))
    city = column_quantiles(known, ["latitude", "longitude"], [0.5])
    j = h.where(~both).join(own, "id", "left").join(broadcast_if_small(by_loc, 100_000), "locality", "left")
    method = (F.when(F.col("own_lat").isNotNull(), "own_weeks").when(F.col("loc_lat").isNotNull(), "locality")
              .otherwise("city"))
    return j.select(
        *h.columns,
        F.coalesce("own_lat", "loc_lat", F.lit(city["latitude"][0]).cast("double")).alias("predicted_latitude"),
        F.coalesce("own_lon", "loc_lon", F.lit(city["longitude"][0]).cast("double")).alias("predicted_longitude"),
        method.alias("method"),
    ).drop("locality")
