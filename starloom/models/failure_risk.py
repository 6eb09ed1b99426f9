"""Predict the probability that a connection attempt fails."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    exp,
    explode,
    greatest,
    least,
    lit,
    zeroifnull,
)

from starloom.functions.measures import is_failure, sums
from starloom.operators.attempts import filter_countable
from starloom.operators.joins import join_lookup, join_lookups
from starloom.operators.vectors import index_categories, indicator_vector
from starloom.sources.scratch import materialize, work_folder

_SETUP_COLUMNS = ("nombre_plataforma", "tipo_dispositivo", "sistema_operativo")
# Precision of the normal prior on each effect, which shrinks rare categories toward the average.
_PRIOR_PRECISION = 5.0
# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class FailureModel:
    """Models the log odds of failure as an intercept plus TV setup effects and a place effect.

    Setup effects cover the platform, device, operating system and platform-OS interaction. Setups
    have low cardinality, so their regression iterates over a small table regardless of log size.
    Places have high cardinality, so their effects are fitted in one aggregation and never
    collected to the driver.
    """

    intercept: float
    setup_effects: DataFrame
    place_effects: DataFrame

    def score(self, attempts: DataFrame) -> DataFrame:
        """Add ``p_failure`` to normalized attempts. Null and unseen categories have zero effect."""
        scored = _with_log_odds(attempts, self.intercept, self.setup_effects)
        joined = join_lookup(scored, self.place_effects, ["localidad"], "left")
        p_failure = _sigmoid(col("log_odds") + zeroifnull("effect"))
        return joined.select(*attempts.columns, p_failure.alias("p_failure"))


def fit_failure_model(attempts: DataFrame) -> FailureModel:
    """Fit the model on countable attempts, scanning the input once."""
    label = is_failure().cast("double").alias("label")
    with work_folder(attempts.sparkSession) as work_dir:
        cells = materialize(
            attempts.groupBy(*_SETUP_COLUMNS, "localidad", label).count(), work_dir
        )
        setups = materialize(
            cells.groupBy(*_SETUP_COLUMNS, "label").agg(*sums("count")), work_dir
        )
        intercept, setup_effects = _fit_setups(setups, work_dir)

        # Estimate each place effect with a single Newton step from zero.
        predicted = _sigmoid(col("log_odds"))
        count = col("count")
        gradient = F.sum(count * (col("label") - predicted))
        information = F.sum(count * predicted * (1 - predicted)) + _PRIOR_PRECISION
        by_place = _with_log_odds(cells, intercept, setup_effects).groupBy("localidad")
        place_effects = materialize(
            by_place.agg((gradient / information).alias("effect"))
        )
    return FailureModel(intercept, setup_effects, place_effects)


def score_later_attempts(log: DataFrame, split_date: date) -> DataFrame:
    """Train on attempts before ``split_date`` and score those on or after it."""
    attempts = filter_countable(log)
    model = fit_failure_model(attempts.filter(col("fecha") < split_date))
    scored = model.score(attempts.filter(col("fecha") >= split_date))
    return scored.select("seq", is_failure().alias("failed"), "p_failure")


def _model_terms() -> list[Column]:
    """Build each row's main effect and interaction term names; null where an input is null."""
    platform, device, system = (
        concat(lit(f"{name}="), name) for name in _SETUP_COLUMNS
    )
    return [platform, device, system, concat(platform, lit(" & "), system)]


def _fit_setups(setups: DataFrame, work_dir: str) -> tuple[float, DataFrame]:
    """Fit a weighted logistic regression; return its intercept and ``effect`` per ``term``."""
    spark = setups.sparkSession
    # Add one success and one failure with no features to keep the fit finite on single-class or
    # empty input.
    prior = spark.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    terms = index_categories(
        setups.select(explode(array(*_model_terms())).alias("term")), "term", work_dir
    )
    indexed = _with_term_values(
        setups.unionByName(prior, allowMissingColumns=True), terms
    )
    features = indicator_vector(max(terms.count(), 1), col("values")).alias("features")
    train_df = materialize(indexed.select("label", "count", features), work_dir)
    (total_weight,) = train_df.agg(F.sum("count")).first()
    model = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(train_df)
    coefs = model.coefficients.toArray()
    effects = spark.createDataFrame(
        pa.table({"index": range(len(coefs)), "effect": coefs})
    )
    return model.intercept, materialize(terms.join(effects, "index").drop("index"))


def _with_term_values(df: DataFrame, term_lookup: DataFrame) -> DataFrame:
    """Add a ``values`` array by looking up each row's terms in a (term, value) table."""
    terms = {f"term_{index}": term for index, term in enumerate(_model_terms())}
    lookups = [(term_lookup.toDF(name, f"{name}_value"), [name]) for name in terms]
    values = array_compact(array(*(f"{name}_value" for name in terms)))
    joined = join_lookups(df.withColumns(terms), lookups, "left")
    return joined.select(*df.columns, values.alias("values"))


def _with_log_odds(
    df: DataFrame, intercept: float, setup_effects: DataFrame
) -> DataFrame:
    log_odds = aggregate("values", lit(intercept), lambda acc, effect: acc + effect)
    return _with_term_values(df, setup_effects).select(
        *df.columns, log_odds.alias("log_odds")
    )


def _sigmoid(log_odds: Column) -> Column:
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped))
