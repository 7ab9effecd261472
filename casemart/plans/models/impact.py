"""Score issues for customer impact, a flag that is often left blank."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit

from casemart.functions.timetext import parse_date
from casemart.plans.models.features import (
    category_terms,
    is_held_out,
    text_terms,
    with_features,
)
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import stage, new_work_folder


def score_customer_impact(
    issues: DataFrame, prior_strength: float = 10.0, iterations: int = 20
) -> DataFrame:
    """Predict each issue's `impact_probability` using logistic regression on its text, type and origin.

    The L2 penalty corresponds to a fixed Gaussian prior, so regularization weakens as the training set grows.
    """
    terms = concat(text_terms(), category_terms("issue_type", "is_external_issue"))
    df = with_features(issues, terms).withColumn(
        "is_held_out", is_held_out(parse_date("created_at"))
    )
    df = stage(df.select("issue_id", "is_held_out", "impacts_customer", "features"))
    target = col("impacts_customer")
    training = df.filter(~col("is_held_out") & target.isNotNull()).withColumn(
        "label", target.cast("double")
    )
    count, positive_rate = training.agg(F.count("*"), avg("label")).first()
    if not count or positive_rate in (0.0, 1.0):
        return df.drop("features").withColumn(
            "impact_probability", lit(positive_rate if count else 0.5)
        )
    reg_param = prior_strength / count
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=iterations, tol=1e-4
    )
    # Save and reload the model to drop its training summary, which references the session and is not serializable.
    model_dir = new_work_folder(issues.sparkSession, "impact-model")
    regression.fit(training).save(model_dir)
    scored = LogisticRegressionModel.load(model_dir).transform(df)
    probability = vector_to_array(col("probability"))[1]
    return scored.select(
        "issue_id",
        "is_held_out",
        "impacts_customer",
        probability.alias("impact_probability"),
    )


def predict_customer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a customer-impact classifier on labelled issues and score all issues."""
    return score_customer_impact(read_bronze(spark, data_dir).issues)
