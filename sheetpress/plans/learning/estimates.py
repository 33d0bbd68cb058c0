"""Impute missing answers in the latest survey year with models trained on earlier years."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    ln,
    transform,
    when,
)

from sheetpress.functions.answers import flag, number
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.plans.learning.features import (
    number_features,
    respondent_features,
    split_by_year,
)
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import (
    ETHICAL_FINANCE,
    EXPENSES,
    INCOME,
    PROFIT_SPLIT,
    WORKERS,
)

# Round predictions to this precision so that results do not depend on floating-point summation order across tasks.
_DECIMALS = 4


def income_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest year's incomes by ridge regression on log income, and impute missing or non-positive ones."""
    tables = Tables(spark, data_dir)
    income = col("target")
    # Expenses are the strongest predictor of income. Interaction terms let other size features compensate when missing.
    missing_expenses = when(number(EXPENSES) > 0, 0.0).otherwise(1.0)
    interactions = transform(
        number_features([WORKERS, *PROFIT_SPLIT]),
        lambda value: value * missing_expenses,
    )
    features = concat(
        respondent_features(tables, without=INCOME),
        array(missing_expenses),
        interactions,
    )
    split = split_by_year(tables, number(INCOME), features)

    training = split.earlier.filter(income > 0).withColumn("label", ln(income))
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    estimate = lit(None).cast("double")
    if min_label is not None:
        model = LinearRegression(regParam=1e-3).fit(split.with_features(training))
        prediction = F.round(
            split.linear_value(model.coefficients, model.intercept), _DECIMALS
        )
        estimate = exp(least(greatest(prediction, lit(min_label)), lit(max_label)))
    imputed_income = when(income > 0, income).otherwise(col("estimate"))
    latest = split.latest.withColumn("estimate", estimate)
    return latest.select(
        *RESPONDENT_KEY,
        income.alias("income"),
        "estimate",
        imputed_income.alias("filled_income")
    )


def ethical_finance_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each respondent in the latest year uses ethical finance.

    Report pages display a missing answer as "no".
    """
    tables = Tables(spark, data_dir)
    split = split_by_year(
        tables,
        flag(ETHICAL_FINANCE),
        respondent_features(tables, without=ETHICAL_FINANCE),
    )

    training = split.earlier.dropna(subset="target").withColumn(
        "label", col("target").cast("double")
    )
    num_examples = training.count()
    probability = lit(None).cast("double")
    if num_examples:
        # The regularisation acts as a fixed prior, so it weakens as the training set grows.
        regression = LogisticRegression(
            family="binomial", regParam=100 / num_examples, tol=1e-4
        )
        model = regression.fit(split.with_features(training))
        probability = F.round(
            1 / (1 + exp(-split.linear_value(model.coefficients, model.intercept))),
            _DECIMALS,
        )
    return split.latest.select(
        *RESPONDENT_KEY, col("target").alias("flag"), probability.alias("probability")
    )
