"""Risk-level classifier: learn an event's risk level from its type, place, hour and measures.

Training uses the typed readings, scoring the decoded topic. The model is a
Spark ML pipeline (indexers, one-hot encoders, mean imputation, multinomial
logistic regression), so fitting and scoring are distributed jobs; the
fitted model is a few coefficients per feature value.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.labels import canonical_risk, plain_upper
from sentinela.sources.messages import read_messages
from sentinela.sources.tables import read_table
from sentinela.streaming.decode import decode_messages

CATEGORICAL = ["tipo_evento", "departamento", "municipio", "zona"]
NUMERIC = ["hora", "temperatura", "humedad"]
# Feature columns are added under this prefix, leaving the event's own columns untouched.
PREFIX = "f_"
# Category that stands for a missing or empty value (encoders reject empty names).
MISSING_CATEGORY = "(sin valor)"
# Temperature the sensors send when the probe is faulty.
FAULT_TEMPERATURE = -999.0


def normalized_risk(column: str = "nivel_riesgo") -> Column:
    """Risk label in canonical spelling (trimmed, upper case, no accent), else null."""
    return canonical_risk(F.col(column))


def risk_features(events: DataFrame) -> DataFrame:
    """Model inputs: categorical place and type, local hour, measures with faults as null."""
    temp = F.col("temperatura").cast("double")
    return events.withColumns(
        {
            f"{PREFIX}hora": F.substring(F.col("datetime"), 12, 2).try_cast("double"),
            f"{PREFIX}temperatura": F.when(temp != F.lit(FAULT_TEMPERATURE), temp),
            f"{PREFIX}humedad": F.col("humedad").cast("double"),
            **{f"{PREFIX}{c}": F.coalesce(F.nullif(plain_upper(F.col(c)), F.lit("")), F.lit(MISSING_CATEGORY)) for c in CATEGORICAL},
        }
    )


def risk_pipeline(max_iter: int = 20, reg_param: float = 0.01) -> Pipeline:
    """Unfitted pipeline from feature columns and a ``label_text`` column to ``prediccion``."""
    categorical = [f"{PREFIX}{c}" for c in CATEGORICAL]
    numeric = [f"{PREFIX}{c}" for c in NUMERIC]
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    imputed = [f"{c}_imp" for c in numeric]
    label = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    stages = [
        label,
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param),
    ]
    return Pipeline(stages=stages)


def fit_risk_model(readings: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on readings whose risk level is known."""
    train = risk_features(readings).withColumn("label_text", normalized_risk()).where(
        F.col("label_text").isNotNull()
    )
    return risk_pipeline(**params).fit(train)


def score_events(model: PipelineModel, events: DataFrame, keep: list[str]) -> DataFrame:
    """Predicted risk level and its probability for each event."""
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="prediccion", labels=labels)
    scored = to_text.transform(model.transform(risk_features(events)))
    best = F.array_max(vector_to_array(F.col("probability")))
    return scored.select(*keep, "prediccion", best.alias("probabilidad"))


def held_out_accuracy(readings: DataFrame, test_fraction: float = 0.2, seed: int = 7, **params) -> float:
    """Share of held-out readings whose risk level the model predicts exactly."""
    labelled = readings.withColumn("_known", normalized_risk()).where(F.col("_known").isNotNull())
    train, test = labelled.randomSplit([1 - test_fraction, test_fraction], seed)
    model = fit_risk_model(train.drop("_known"), **params)
    scored = score_events(model, test, ["_known"])
    return scored.agg(F.avg((F.col("prediccion") == F.col("_known")).cast("double"))).first()[0]


def risk_level_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the typed readings in ``folder`` and score every decoded topic record.

    Each record keeps its risk level as sent and, in ``nivel_canonico``, the
    level that spelling stands for, so live accuracy can be tracked by
    comparing it with ``prediccion``.
    """
    model = fit_risk_model(read_table(spark, folder, "sensor_readings"))
    events = decode_messages(read_messages(spark, folder), keep=("partition", "offset"))
    events = events.withColumn("nivel_canonico", normalized_risk())
    return score_events(
        model, events, ["partition", "offset", "sensor_id", "tipo_evento", "nivel_riesgo", "nivel_canonico"]
    )
