"""What drives delinquency: correlations, a risk model and borrower segments.

Units are accepted loans with at least one accepted payment.  Everything is
aggregated to loan grain with built-in aggregates before any model sees it;
the models are Spark MLlib estimators, so training is distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelens.plans.credit import DEFAULT_AS_OF, scorecard_age

LOAN = ["client_id", "loan_name"]
CATEGORICAL = ["gender", "education", "job_type", "family_status", "region", "children"]
NUMERIC = ["age", "income", "loan_amount", "payment_numbers", "log_term"]


def loan_units(loans: DataFrame, payments: DataFrame, borrowers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per loan with payments: share of flagged payments, any flag,
    and the borrower's current traits and the loan's terms."""
    per_loan = payments.groupBy(*LOAN).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("status"), F.lit(1))).alias("flagged"),
    )
    traits = borrowers.select(
        "client_id",
        "gender",
        "education",
        "job_type",
        "family_status",
        "region",
        F.col("count_of_children").cast("double").alias("count_of_children"),
        F.col("income").cast("double").alias("income"),
        scorecard_age("birth_date", as_of).cast("double").alias("age"),
    )
    terms = loans.select(*LOAN, F.col("loan_amount").cast("double").alias("loan_amount"),
                         F.col("payment_numbers").cast("double").alias("payment_numbers"))
    return (
        per_loan.join(terms, LOAN)
        .join(traits, "client_id", "left")
        .withColumn("y", F.col("flagged") / F.col("payments"))
        .withColumn("label", (F.col("flagged") > 0).cast("int"))
    )


def overdue_correlations(units: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares slope of each loan's flagged
    share against each trait, over the loans where the trait is known; null
    where either doesn't vary."""
    features = ["income", "age", "count_of_children", "loan_amount", "payment_numbers"]
    stacked = units.select(
        "y",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("f"),
    ).select("f.feature", "f.x", "y").filter(F.col("x").isNotNull())
    return stacked.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation"),
        F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("slope"),
        F.avg("y").alias("mean_y"),
    )


def _prepared(units: DataFrame) -> DataFrame:
    out = units.withColumn("children", F.coalesce(F.col("count_of_children").cast("int").cast("string"), F.lit("unknown")))
    out = out.withColumn("log_term", F.log1p("payment_numbers"))
    for c in ("gender", "education", "job_type", "family_status", "region"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    means = out.agg(*[F.avg(c).alias(c) for c in ("age", "income")]).first()
    return out.fillna({"age": float(means["age"] or 0.0), "income": float(means["income"] or 0.0)})


def overdue_risk_model(units: DataFrame, seed: int = 7) -> DataFrame:
    """Fit a logistic regression of "this loan had a flagged payment" on the
    borrower's traits and the loan's terms, and score every loan."""
    data = _prepared(units)
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL]))
    stages.append(VectorAssembler(inputCols=NUMERIC, outputCol="num"))
    stages.append(StandardScaler(inputCol="num", outputCol="num_std", withMean=True, withStd=True))
    stages.append(VectorAssembler(inputCols=["num_std"] + [f"{c}_oh" for c in CATEGORICAL], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0001, tol=1e-7))
    model = Pipeline(stages=stages).fit(data)
    scored = model.transform(data)
    return scored.select(*LOAN, "label", vector_to_array("probability")[1].alias("probability"))


def borrower_clusters(units: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment borrowers with k-means on standardized traits and delinquency,
    then profile each segment."""
    per_client = _prepared(units).groupBy("client_id").agg(
        F.first("age").alias("age"),
        F.first("income").alias("income"),
        F.first(F.coalesce(F.col("count_of_children"), F.lit(0.0))).alias("children"),
        F.count(F.lit(1)).cast("double").alias("loans"),
        (F.sum("flagged") / F.sum("payments")).alias("flagged_share"),
        F.max("label").alias("debtor"),
    )
    cols = ["age", "income", "children", "loans", "flagged_share"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    assigned = pipe.fit(per_client).transform(per_client)
    return assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("borrowers"),
        F.avg("age").alias("avg_age"),
        F.avg("income").alias("avg_income"),
        F.avg("children").alias("avg_children"),
        F.avg("loans").alias("avg_loans"),
        F.avg("flagged_share").alias("flagged_share"),
        F.avg("debtor").alias("debtor_share"),
    ).orderBy("segment")
