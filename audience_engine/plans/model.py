"""Propensity model on MLlib.

Training, scoring and evaluation all run as Spark jobs: features are bound by
name through a ``VectorAssembler``, the classifier is MLlib's gradient-boosted
trees, scores stay in the JVM (``vector_to_array`` on the probability), and
the metrics are aggregates over the scored rows. Only the per-feature
importances (one number per feature) and single metric values come back to
the driver.
"""

from __future__ import annotations


from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.draws import uniform_draw
from audience_engine.settings import ModelSettings

EXCLUDED = ("acct", "label", "split", "fold")
# Training rows of one task. A stored table of so many rows is small and would be read by few tasks,
# but each tree passes over all rows several times.
TRAINING_ROWS_PER_TASK = 10_000


def feature_names(df: DataFrame) -> list[str]:
    """Every numeric column except the key, the label and helper columns."""
    numeric = (T.NumericType,)
    return [f.name for f in df.schema.fields if f.name not in EXCLUDED and isinstance(f.dataType, numeric)]


def assemble_features(names: list[str]) -> VectorAssembler:
    """All features as numbers, no encoding or scaling."""
    return VectorAssembler(inputCols=list(names), outputCol="features", handleInvalid="keep")


def split_train_test(df: DataFrame, test: float = 0.05, seed: int | str = 42, key: str = "acct") -> DataFrame:
    """Unstratified random split: ``split`` is 'test' with probability ``test``."""
    u = uniform_draw(f"split:{seed}", key)
    return df.withColumn("split", F.when(u < F.lit(float(test)), F.lit("test")).otherwise(F.lit("train")))


def propensity_pipeline(names: list[str], settings: ModelSettings = ModelSettings()) -> Pipeline:
    gbt = GBTClassifier(labelCol="label_d", featuresCol="features", maxIter=settings.trees,
                        maxDepth=settings.depth, stepSize=settings.step, seed=settings.seed, **settings.extra)
    return Pipeline(stages=[assemble_features(names), gbt])


def train_propensity(labelled: DataFrame, names: list[str], settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """Fit the boosted-tree classifier, unweighted.

    Raises ``ValueError`` when the rows do not hold both labels, since no
    classifier can be fitted then.
    """
    data = labelled.withColumn("label_d", F.col("label").cast("double"))
    classes = data.agg(F.count(F.when(F.col("label_d") == 1, 1)).alias("p"),
                       F.count(F.when(F.col("label_d") != 1, 1)).alias("q")).first()
    if not classes["p"] or not classes["q"]:
        raise ValueError(f"training rows need both labels; found {classes['p']} positive "
                         f"and {classes['q']} negative")
    tasks = -(-(classes["p"] + classes["q"]) // TRAINING_ROWS_PER_TASK)
    if tasks > 1:
        data = data.repartition(tasks)
    return propensity_pipeline(names, settings).fit(data)


def feature_importance(model: PipelineModel, names: list[str]) -> DataFrame:
    """Importance of each feature, named by the assembler's own input order.

    Ranks are 1 for the most important, ties broken by feature name.
    """
    gbt = model.stages[-1]
    weights = gbt.featureImportances.toArray().tolist()
    inputs = model.stages[0].getInputCols()
    rows = sorted(zip(inputs, weights), key=lambda r: (-r[1], r[0]))
    session = SparkSession.getActiveSession()
    data = [(n, float(w), i + 1) for i, (n, w) in enumerate(rows)]
    schema = "feature string, importance double, rank int"
    return session.createDataFrame(data, schema)


def save_model(model: PipelineModel, path: str) -> str:
    """Persist the fitted pipeline for a later scoring job."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_accounts(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``(acct, prediction, prob0, prob1)`` with ``prediction = prob1 > prob0``."""
    scored = model.transform(df)
    prob = vector_to_array("probability")
    return scored.select("acct", F.when(prob[1] > prob[0], 1).otherwise(0).alias("prediction"),
                         prob[0].alias("prob0"), prob[1].alias("prob1"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "prob1") -> DataFrame:
    """Positives, negatives and the exact area under the ROC curve, ties counting one half.

    ``numBins=0`` keeps every distinct score as a curve point, so the area is
    exact; equal scores form one point, which gives ties half credit.
    """
    counts = scored.agg(F.count(F.when(F.col(label) == 1, 1)).alias("positives"),
                        F.count(F.when(F.col(label) != 1, 1)).alias("negatives")).first()
    auc = None
    if counts["positives"] and counts["negatives"]:
        data = scored.select(F.col(score).cast("double").alias("raw"), F.col(label).cast("double").alias("lbl"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="lbl", metricName="areaUnderROC",
                                            numBins=0).evaluate(data)
    spark = scored.sparkSession
    return spark.createDataFrame([(counts["positives"], counts["negatives"], auc)],
                                 "positives bigint, negatives bigint, auc double")


def precision_recall(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Positive-class precision and recall of a hard prediction."""
    p = F.col(prediction) == 1
    y = F.col(label) == 1
    agg = scored.agg(F.count(F.when(p & y, 1)).alias("tp"), F.count(F.when(p, 1)).alias("predicted"),
                     F.count(F.when(y, 1)).alias("positives"))
    return agg.select("tp", "predicted", "positives",
                      F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
                      F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).alias("recall"))


def evaluate(scored_with_label: DataFrame) -> dict:
    auc = roc_auc(scored_with_label).first()
    pr = precision_recall(scored_with_label).first()
    return {"rows": auc["positives"] + auc["negatives"], "auc": auc["auc"],
            "precision": pr["precision"], "recall": pr["recall"]}


def check_model(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Rescore labelled rows and report AUC, precision and recall.

    When ``labelled`` is the training set the figures are in-sample.
    """
    scored = score_accounts(model, labelled).join(labelled.select("acct", "label"), "acct")
    m = evaluate(scored)
    return labelled.sparkSession.createDataFrame(
        [(labelled.count(), m["auc"], m["precision"], m["recall"])],
        "rows bigint, auc double, precision double, recall double")


def cross_validate(labelled: DataFrame, names: list[str], folds: int = 5,
                   settings: ModelSettings = ModelSettings(), parallelism: int | None = None) -> DataFrame:
    """Per fold: rows and the AUC of a model trained on the other folds.

    Folds come from a hash draw, so they are disjoint and cover every row.
    The fold models are fitted concurrently (Spark runs jobs from several
    threads side by side), as ``CrossValidator(parallelism=...)`` does.
    """
    from concurrent.futures import ThreadPoolExecutor

    with_fold = labelled.withColumn(
        "fold", (F.floor(uniform_draw(f"fold:{settings.seed}") * folds) + 1).cast("int"))

    def run(k: int):
        train = with_fold.where(F.col("fold") != k)
        test = with_fold.where(F.col("fold") == k)
        n = test.count()
        classes = train.agg(F.count(F.when(F.col("label") == 1, 1)).alias("p"),
                            F.count(F.when(F.col("label") != 1, 1)).alias("q")).first()
        auc = None
        if n and classes["p"] and classes["q"]:
            model = train_propensity(train, names, settings)
            scored = score_accounts(model, test).join(test.select("acct", "label"), "acct")
            auc = roc_auc(scored).first()["auc"]
        return (k, n, auc)

    with ThreadPoolExecutor(max_workers=parallelism or folds) as pool:
        results = list(pool.map(run, range(1, folds + 1)))
    return labelled.sparkSession.createDataFrame(results, "fold int, rows bigint, auc double")


def minmax_scale(matrix: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rescale each feature to [0, 1] with one aggregate for all minima and maxima.

    A constant column becomes 0.5, as MLlib's ``MinMaxScaler`` does.
    """
    names = names or feature_names(matrix)
    bounds = matrix.selectExpr(*[f"min(`{n}`) AS `lo_{n}`" for n in names] +
                               [f"max(`{n}`) AS `hi_{n}`" for n in names]).first()
    exprs = []
    for n in names:
        lo, hi = bounds[f"lo_{n}"], bounds[f"hi_{n}"]
        if lo is None or hi is None:
            exprs.append(f"CAST(NULL AS DOUBLE) AS `{n}`")
        elif hi == lo:
            exprs.append(f"0.5D AS `{n}`")
        else:
            exprs.append(f"(CAST(`{n}` AS DOUBLE) - {float(lo)!r}D) / {float(hi - lo)!r}D AS `{n}`")
    return matrix.selectExpr("acct", *exprs)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a model is stored at ``path``; faults other than a missing path are raised."""
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
