"""Estimates the effect of channel on retention, controlling for insurance and state.

The model is a ridge logistic regression on indicator variables. It only needs a contingency table with ten
cells per state, which Spark aggregates. That table is as small as the model itself, so it is collected to the
driver and fitted by Newton's method, which converges where a first-order solver stops short of the optimum.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from funnelwright.declarations import ACCEPTED_CHANNELS
from funnelwright.operators.channels import is_accepted_channel

_SCHEMA = pa.schema(
    [("feature", pa.string()), ("therapists", pa.int64()), ("odds_ratio", pa.float64())]
)
_MAX_STEPS = 200


def contingency_table(therapists: DataFrame, min_state_size: int) -> DataFrame:
    """Count total and retained therapists per channel, insurance status and state, pooling small states as null."""
    state_size = F.sum("therapists").over(Window.partitionBy("state"))
    return (
        therapists.where(col("active_6m").isNotNull() & is_accepted_channel())
        .groupBy(
            "channel",
            col("insurance_accepted").eqNullSafe(True).alias("insured"),
            "state",
        )
        .agg(count("*").alias("therapists"), count_if("active_6m").alias("retained"))
        .withColumn("state", when(state_size >= min_state_size, col("state")))
        .groupBy("channel", "insured", "state")
        .agg(
            F.sum("therapists").alias("therapists"), F.sum("retained").alias("retained")
        )
    )


def _fit_logistic_regression(
    design: np.ndarray,
    state_codes: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
) -> np.ndarray:
    """Return the coefficients of the ``design`` columns (unpenalised intercept first), followed by the state
    coefficients. ``state_codes`` holds each cell's zero-based state index, or -1 for no state.

    Each cell has at most one state, so the state block of the Hessian is diagonal and is eliminated in linear time.
    """
    has_state = state_codes >= 0
    num_states = state_codes.max() + 1
    is_penalised = np.arange(design.shape[1]) > 0

    def sum_by_state(values: np.ndarray) -> np.ndarray:
        return np.bincount(state_codes[has_state], values[has_state], num_states)

    coefs = np.zeros(design.shape[1])
    state_coefs = np.zeros(num_states)
    for _ in range(_MAX_STEPS):
        probability = 1 / (
            1 + np.exp(-design @ coefs - np.append(state_coefs, 0.0)[state_codes])
        )
        error, weight = trials * probability - successes, trials * probability * (
            1 - probability
        )
        cross_hessian = np.array([sum_by_state(weight * column) for column in design.T])
        state_gradient = sum_by_state(error) + state_coefs
        state_hessian = sum_by_state(weight) + 1
        step = np.linalg.solve(
            (design.T * weight) @ design
            + np.diag(is_penalised)
            - (cross_hessian / state_hessian) @ cross_hessian.T,
            design.T @ error
            + is_penalised * coefs
            - cross_hessian @ (state_gradient / state_hessian),
        )
        state_step = (state_gradient - step @ cross_hessian) / state_hessian
        step_norm = np.abs(np.concatenate([step, state_step])).max()
        coefs -= step / max(step_norm, 1.0)
        state_coefs -= state_step / max(step_norm, 1.0)
        if step_norm < 1e-6:
            return np.concatenate([coefs, state_coefs])
    raise ArithmeticError(
        f"The retention regression did not converge in {_MAX_STEPS} steps"
    )


def odds_ratios(
    therapists: DataFrame,
    baseline_channel: str = "paid_search",
    min_state_size: int = 100,
) -> DataFrame:
    """Estimate each feature's retention odds ratio, holding all other features constant."""
    spark = therapists.sparkSession
    cells = contingency_table(therapists, min_state_size).toArrow().to_pandas()
    trials = cells["therapists"].to_numpy()
    successes = cells["retained"].to_numpy()
    if not 0 < successes.sum() < trials.sum():
        return spark.createDataFrame(_SCHEMA.empty_table())

    indicators = {
        "intercept": np.ones(len(cells)),
        "insurance_accepted": cells["insured"],
    }
    indicators |= {
        f"channel={name}": cells["channel"] == name
        for name in ACCEPTED_CHANNELS
        if name != baseline_channel
    }
    design = np.column_stack(list(indicators.values())).astype(int)
    state_codes, states = pd.factorize(cells["state"], sort=True)
    result_columns = {
        "feature": [*indicators, *[f"state={name}" for name in states]],
        "therapists": [
            *(trials @ design),
            *cells.groupby("state")["therapists"].sum()[states],
        ],
        "odds_ratio": np.exp(
            _fit_logistic_regression(design, state_codes, trials, successes)
        ),
    }
    return spark.createDataFrame(pa.table(result_columns, _SCHEMA)).where(
        "feature != 'intercept'"
    )
