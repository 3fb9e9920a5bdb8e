"""A learned judge of whether an assistant answer is grounded in the data.

Features come from the trace's own spans and from the fault and order tables, never
from ratings: how many fault codes and part numbers the answer cites, how many of them
the data lacks, whether the machine and code the answer names were actually logged
together, whether the answer's code is the one asked about, and the shape of the trace
(tool calls, errors, length). A logistic regression (Spark ML, trained on the
executors) maps them to p(grounded). Labels are majority reviewer votes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.operators.text import FAULT_CODE_RE, PART_ID_RE
from roastery.operators.traces import distinct_spans, root_spans

MACHINE_RE = r"EM-\d{7}"

FEATURES = [
    "n_codes", "n_unknown_codes", "n_parts", "n_unknown_parts", "pair_logged", "asked_code_cited",
    "n_tool_spans", "n_error_spans", "answer_len",
]


def trace_features(spans: DataFrame, faults: DataFrame, orders: DataFrame) -> DataFrame:
    """One feature row per trace with a root span."""
    roots = root_spans(spans).select("trace_id", "span_id", F.col("input").alias("q"), F.col("output").alias("a"), "state")
    known_codes = faults.select(F.upper(F.trim("fault_code")).alias("token")).distinct()
    known_parts = orders.select(F.col("part_id").alias("token")).distinct()
    pairs = faults.select(
        F.upper(F.trim("machine_id")).alias("m"), F.upper(F.trim("fault_code")).alias("c")
    ).distinct()

    a = F.coalesce(F.col("a"), F.lit(""))
    cites = roots.select(
        "trace_id",
        F.array_distinct(F.regexp_extract_all(a, F.lit(FAULT_CODE_RE), 0)).alias("codes"),
        F.array_distinct(F.regexp_extract_all(a, F.lit(PART_ID_RE), 0)).alias("parts"),
    )
    code_rows = cites.select("trace_id", F.explode("codes").alias("token"))
    part_rows = cites.select("trace_id", F.explode("parts").alias("token"))
    unknown_codes = code_rows.join(known_codes, "token", "left_anti").groupBy("trace_id").agg(F.count(F.lit(1)).alias("n_unknown_codes"))
    unknown_parts = part_rows.join(known_parts, "token", "left_anti").groupBy("trace_id").agg(F.count(F.lit(1)).alias("n_unknown_parts"))

    named = roots.select(
        "trace_id",
        F.regexp_extract(a, MACHINE_RE, 0).alias("m"),
        F.regexp_extract(a, FAULT_CODE_RE, 0).alias("c"),
    )
    logged = named.join(pairs.withColumn("pair_logged", F.lit(1.0)), ["m", "c"], "left").select(
        "trace_id", F.coalesce("pair_logged", F.lit(0.0)).alias("pair_logged")
    )
    shape = distinct_spans(spans).groupBy("trace_id").agg(
        F.count_if(F.col("parent_id").isNotNull()).alias("n_tool_spans"),
        F.count_if(F.col("state") == "ERROR").alias("n_error_spans"),
    )
    asked = F.regexp_extract(F.coalesce(F.col("q"), F.lit("")), FAULT_CODE_RE, 0)
    base = roots.select(
        "trace_id",
        "state",
        F.when((asked != "") & a.contains(asked), 1.0).otherwise(0.0).alias("asked_code_cited"),
        F.log1p(F.length(a)).alias("answer_len"),
    )
    out = (
        base.join(cites.select("trace_id", F.size("codes").alias("n_codes"), F.size("parts").alias("n_parts")), "trace_id", "left")
        .join(unknown_codes, "trace_id", "left")
        .join(unknown_parts, "trace_id", "left")
        .join(logged, "trace_id", "left")
        .join(shape, "trace_id", "left")
    )
    return out.select("trace_id", "state", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES])


@dataclass
class Judge:
    model: PipelineModel
    held_out_auc: float | None
    held_out_count: int


def train(features: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> Judge:
    """Fit on labelled traces with trace_id % holdout_mod != 0; score AUC on the rest."""
    data = features.join(labels, "trace_id")
    is_test = (F.col("trace_id") % holdout_mod) == 0
    train_df = data.where(~is_test)
    test_df = data.where(is_test)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipe.fit(train_df)
    n_test = test_df.count()
    auc = None
    if n_test > 0 and test_df.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test_df))
    return Judge(model, auc, n_test)


def score(judge: Judge, features: DataFrame) -> DataFrame:
    """p(grounded) for every trace whose root has finished (non-null state)."""
    done = features.where(F.col("state").isNotNull())
    return judge.model.transform(done).select("trace_id", vector_to_array("probability")[1].alias("p_grounded"))
