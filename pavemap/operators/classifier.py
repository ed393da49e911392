"""Pavedness classifier: learns paved vs unpaved from road attributes.

Labels are the mapped OSM surface classes of enriched rows; features are the
highway class, smoothness, urban flag, country and a few tag-derived signals.
Training is Spark ML logistic regression (distributed L-BFGS over one-hot
features), so it scales with the labelled rows; scoring is a plain
projection.  Rows whose `fid` is divisible by 5 are held out for evaluation.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("highway", "smoothness", "urban_flag", "country")
TAG_FLAGS = ("name", "bridge", "oneway", "lanes", "width", "layer")


def features(rows: DataFrame) -> DataFrame:
    tags = F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>"))
    out = rows.withColumn("urban_flag", F.coalesce(F.col("urban").cast("string"), F.lit("unknown")))
    for c in ("highway", "smoothness"):
        out = out.withColumn(c + "_f", F.coalesce(F.col(c), F.lit("<none>")))
    out = out.withColumn("country_f", F.coalesce(F.col("country"), F.lit("<none>")))
    for k in TAG_FLAGS:
        out = out.withColumn("tag_" + k, F.when(F.try_element_at(tags, F.lit(k)).isNotNull(), 1.0).otherwise(0.0))
    lanes = F.try_element_at(tags, F.lit("lanes")).try_cast("double")
    return out.withColumn("lanes_n", F.coalesce(F.log1p(F.greatest(lanes, F.lit(0.0))), F.lit(0.0)))


def is_holdout() -> F.Column:
    return F.pmod(F.col("fid"), F.lit(5)) == 0


def pipeline() -> Pipeline:
    cols = [c + "_f" if c in ("highway", "smoothness", "country") else c for c in CATEGORICAL]
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in cols]
    enc = OneHotEncoder(inputCols=[c + "_i" for c in cols], outputCols=[c + "_v" for c in cols],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_v" for c in cols] + ["tag_" + k for k in TAG_FLAGS] + ["lanes_n"],
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=idx + [enc, vec, lr])


def train(enriched: DataFrame):
    labelled = features(enriched.where(F.col("osm_surface_class").isNotNull()))
    data = labelled.withColumn("label", (F.col("osm_surface_class") == "paved").cast("double"))
    return pipeline().fit(data.where(~is_holdout()))


def score(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(features(rows))
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("probability_paved", p).withColumn(
        "predicted_class", F.when(F.col("probability_paved") >= 0.5, "paved").otherwise("unpaved"))


def holdout_accuracy(model, enriched: DataFrame) -> DataFrame:
    """Held-out accuracy next to the per-country majority-label baseline."""
    labelled = enriched.where(F.col("osm_surface_class").isNotNull())
    train_rows = labelled.where(~is_holdout())
    majority = (
        train_rows.groupBy("country", "osm_surface_class").count()
        .groupBy("country").agg(F.max_by("osm_surface_class", F.struct("count", "osm_surface_class")).alias("majority"))
    )
    held = score(model, labelled.where(is_holdout())).join(majority, "country", "left")
    return held.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted_class") == F.col("osm_surface_class")).cast("double")).alias("accuracy"),
        F.avg((F.coalesce(F.col("majority"), F.lit("")) == F.col("osm_surface_class")).cast("double"))
        .alias("baseline"),
    )


def label_unknown(model, enriched: DataFrame) -> DataFrame:
    """Predictions for roads with neither a mapped class nor a model prediction."""
    unknown = enriched.where(F.col("osm_surface_class").isNull() & F.col("pred_class").isNull())
    # A road can have several rows; of their labels the one more likely paved counts.
    best = F.max(F.struct("probability_paved", "predicted_class")).alias("best")
    return score(model, unknown).groupBy("source_file", "fid").agg(best).select(
        "source_file", "fid", "best.predicted_class", "best.probability_paved")
