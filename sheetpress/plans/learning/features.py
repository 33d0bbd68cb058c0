"""Build feature vectors for respondents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    log1p,
    signum,
    transform,
    zip_with,
)

from sheetpress.functions.answers import lookup_answers, is_indicator
from sheetpress.functions.expressions import constant
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.respondents import standing_respondents
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import NUMERIC_KINDS, ORGANISATIONS
from sheetpress.workspace import checkpoint_to_shared_folder


class YearSplit(NamedTuple):
    """Rows of ``target``, ``inputs`` and ``territory``, split into earlier years (training) and the latest (holdout)."""

    earlier: DataFrame
    latest: DataFrame
    territories: list[str]

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` vector of the inputs followed by the one-hot encoded territory. ``df`` must not be empty."""
        df = df.withColumns(
            {"dense": array_to_vector("inputs"), "codes": array("territory")}
        )
        df = CountVectorizerModel.from_vocabulary(
            self.territories, "codes", "place"
        ).transform(df)
        return VectorAssembler(
            inputCols=["dense", "place"], outputCol="features"
        ).transform(df)

    def linear_value(self, coefficients: Vector, intercept: float) -> Column:
        """Return the linear predictor of a model fitted on ``with_features`` as a column expression.

        A fitted model references its session through its training summary, so it cannot always be serialised to tasks.
        """
        weights = coefficients.toArray().tolist()
        num_inputs = len(coefficients) - len(self.territories)
        terms = zip_with(
            "inputs",
            constant(weights[:num_inputs], "array<double>"),
            lambda value, weight: value * weight,
        )
        territory_weights = constant(
            dict(zip(self.territories, weights[num_inputs:])), "map<string, double>"
        )
        return aggregate(
            terms,
            territory_weights[col("territory")] + intercept,
            lambda acc, term: acc + term,
        )


def feature_names(lookup: DataFrame, column: str) -> list[str]:
    """Collect a column's sorted, distinct non-null values from a lookup table, such as the registry or territories."""
    return sorted(row[0] for row in lookup.select(column).dropna().distinct().collect())


def indicator_names(tables: Tables, kinds: Sequence[str], without: str) -> list[str]:
    """Return the registered properties of the given kinds, excluding the target property ``without``."""
    registry = tables["property_registry"]
    return feature_names(
        registry.filter(col("kind").isin(*kinds) & (col("property") != without)),
        "property",
    )


def number_features(properties: list[str]) -> Column:
    """Encode each numeric property as two features: a non-null indicator and its signed log-scaled value."""

    def encode_number(value: Column) -> Column:
        signed_log = coalesce(signum(value) * log1p(F.abs(value)), lit(0.0))
        return array(value.isNotNull().cast("double"), signed_log)

    return flatten(transform(_answers(properties)["number"], encode_number))


def boolean_features(properties: list[str]) -> Column:
    """Encode each boolean property as 1 for yes, 0 for no and 0.5 for anything else."""
    return transform(
        _answers(properties)["flag"],
        lambda flag: coalesce(flag.cast("double"), lit(0.5)),
    )


def respondent_features(tables: Tables, without: str) -> Column:
    """Build a feature array from the mode and all indicators except the target property ``without``."""
    return concat(
        array((col("mode") == ORGANISATIONS).cast("double")),
        number_features(indicator_names(tables, NUMERIC_KINDS, without)),
        boolean_features(indicator_names(tables, ["boolean"], without)),
    )


def split_by_year(tables: Tables, target: Column, inputs: Column) -> YearSplit:
    """Compute targets and inputs for the current respondents, holding out the latest year from training."""
    respondents = standing_respondents(
        tables, is_indicator(), typed=True, target=target, inputs=inputs
    )
    dataset = checkpoint_to_shared_folder(
        respondents.select(
            *RESPONDENT_KEY, "survey_year", "territory", "target", "inputs"
        )
    )
    is_latest = col("survey_year") == dataset.agg(F.max("survey_year")).first()[0]
    return YearSplit(
        dataset.filter(~is_latest),
        dataset.filter(is_latest),
        feature_names(tables["territories"], "code"),
    )


def _answers(properties: list[str]) -> Column:
    return lookup_answers(
        constant(dict.fromkeys(properties, True), "map<string, boolean>")
    )
