"""Predict from a launch's first steps whether it will run out of memory.

A fixed threshold only alerts when memory is almost exhausted. A logistic regression on the level
and trend of free memory and on the run's batch size warns early enough to act.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from lmfeed.functions.sql import is_finite, named
from lmfeed.operators.ordering import step_block
from lmfeed.operators.runs import with_settings
from lmfeed.operators.step_log import EVENT_KEY, LAUNCH_KEY
from lmfeed.session import materialize
from lmfeed.sources.store import Table

# Number of steps at the start of a launch that are used to compute its features.
EARLY_STEPS = 50
REGULARIZATION = 0.01

# Feature expressions. Missing values are imputed as 0; ``has_readings`` flags missing readings.
FEATURES = {
    "has_readings": "int(lowest_free IS NOT NULL)",
    "lowest_free": "lowest_free",
    "log_lowest_free": "ln(lowest_free + 0.02)",
    "decline": f"tanh(-4 * {EARLY_STEPS} * trend)",
    "projected_free": f"greatest(least(mean_free + 4 * {EARLY_STEPS} * trend, mean_free), 0)",
    "cpu_load": "cpu_load / 100",
    "on_cpu": "int(device = 'cpu')",
    "log_batch_slots": "ln(max_length) + ln(batch_size)",
}


def launch_features(
    launches: DataFrame, samples: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add ``early_samples`` and ``FEATURES`` to ``launches``, without leakage from later steps."""
    free_ratio = "if(mem_total > 0, least(greatest(mem_available, 0), mem_total) / mem_total, NULL)"
    readings = (
        samples.filter(f"global_step - resumed_from <= {EARLY_STEPS}")
        .selectExpr(
            *EVENT_KEY,
            "global_step - resumed_from AS age",
            f"if(mem_available IS NULL, NULL, {free_ratio}) AS free",
            f"if({is_finite('cpu_percent')}, cpu_percent, NULL) AS cpu",
        )
        .dropDuplicates(EVENT_KEY)
        .groupBy(*LAUNCH_KEY)
        .agg(
            *named(
                samples="count(*)",
                lowest_free="min(free)",
                mean_free="avg(free)",
                # The ridge penalty shrinks the slope of a few noisy, closely spaced readings.
                trend="coalesce(regr_sxy(free, age) / (regr_sxx(free, age) + 100), 0)",
                cpu_load="avg(cpu)",
            )
        )
    )
    enriched = with_settings(
        launches, runs, ["max_length", "batch_size"], step_block("attempt")
    )
    return enriched.join(readings, LAUNCH_KEY, "left").select(
        *launches.columns,
        *named(early_samples="coalesce(samples, 0)"),
        *named(
            **{name: f"coalesce(double({expr}), 0)" for name, expr in FEATURES.items()}
        ),
    )


def fit_memory_model(
    launches: DataFrame, samples: DataFrame, runs: DataFrame, model_dir: str
) -> DataFrame:
    """Fit the model on ``launches`` with a known exit reason, and save its weights as a table."""
    finished = launches.filter("exit_reason IS NOT NULL")
    training = materialize(
        launch_features(finished, samples, runs).selectExpr(
            "double(exit_reason = 'out_of_memory') AS label", *FEATURES
        )
    )
    total, positives = training.selectExpr("count(*)", "count_if(label = 1)").first()
    if 0 < positives < total:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(
            assembler.transform(training)
        )
        coefficients = zip(
            ["intercept", *FEATURES], [model.intercept, *model.coefficients]
        )
        # Round off floating-point noise caused by nondeterministic task completion order.
        weights = {name: round(weight, 6) for name, weight in coefficients}
    else:
        # A classifier needs both classes, so fall back to the smoothed base rate.
        weights = {"intercept": math.log((positives + 1) / (total - positives + 1))}
    spark = launches.sparkSession
    table = pa.table({"feature": list(weights), "weight": list(weights.values())})
    return Table(spark, model_dir).replace(spark.createDataFrame(table).coalesce(1))


def predict_out_of_memory(
    launches: DataFrame, samples: DataFrame, runs: DataFrame, model_dir: str
) -> DataFrame:
    """Score each launch with the saved model, returning an out-of-memory ``risk`` from 0 to 1."""
    weights = dict(Table(launches.sparkSession, model_dir).read().collect())
    terms = [
        f"{weights.pop('intercept')!r}D",
        *(f"{w!r}D * {name}" for name, w in weights.items()),
    ]
    return launch_features(
        launches.select(*LAUNCH_KEY, "device"), samples, runs
    ).selectExpr(
        *LAUNCH_KEY, "early_samples", f"1 / (1 + exp(-({' + '.join(terms)}))) AS risk"
    )
