"""Tune ridge and lasso regularization for the delay-hours model by cross-validation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame

from latecast.errors import UnusableInput
from latecast.ml.binned_rows import SharedBlocks
from latecast.ml.families import least_squares
from latecast.ml.grid_search import Grid, tune

ALPHAS = {
    "ridge": (0.1, 1.0, 10.0, 100.0, 1000.0),
    "lasso": (0.001, 0.01, 0.1, 1.0, 10.0),
}
# Effectively disable the iteration limit so that the solver runs until convergence.
CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-10}


class PenaltyTrial(NamedTuple):
    penalty: str
    alpha: float
    cv_mse: float
    nonzero_coefficients: int
    test_r2: float | None


class PenaltyGrid(Grid):
    """Parameter grid over `penalty` and `alpha` for least squares with an unpenalized intercept.

    'ridge' minimizes the sum of squared errors plus alpha times the squared L2 norm of the coefficients;
    'lasso' minimizes half the mean squared error plus alpha times their L1 norm.
    """

    def fit(
        self, df: DataFrame, params: Mapping, shared_blocks: SharedBlocks | None = None
    ) -> Model:
        if params["penalty"] == "lasso":
            return super().fit(
                df,
                {
                    "regParam": params["alpha"],
                    "elasticNetParam": 1.0,
                    **CONVERGENCE_PARAMS,
                },
            )
        # Rescale alpha: Spark averages the errors and divides the ridge penalty by the label's standard deviation.
        scale = df.selectExpr("stddev_pop(label) / count(*)").first()[0]
        return super().fit(
            df, {"regParam": params["alpha"] * scale, **CONVERGENCE_PARAMS}
        )


def search_penalties(
    examples: DataFrame, alphas: Mapping[str, Sequence[float]] = ALPHAS
) -> list[PenaltyTrial]:
    """Cross-validate each penalty and alpha, then refit on the full training split and evaluate on the test split."""
    test_df = examples.where("dataset = 'test'")
    if test_df.isEmpty():
        raise UnusableInput("there are too few examples to set any aside for testing")
    # Use a separate grid for each parameter combination so that every one is refitted.
    grids = {
        f"{penalty}_{index}": PenaltyGrid(
            least_squares(), {"penalty": [penalty], "alpha": [float(alpha)]}
        )
        for penalty, strengths in alphas.items()
        for index, alpha in enumerate(strengths)
    }
    trials, refitted = tune(examples, grids, "mse", scaled=True)
    test_r2 = dict(
        refitted.metrics(refitted.predictions(test_df)).select("model", "r2").collect()
    )
    nonzero_counts = {
        name: int(model.coefficients.numNonzeros())
        for name, model in refitted.models.items()
    }
    return [
        PenaltyTrial(
            *trial.setting.values(),
            trial.mean_score,
            nonzero_counts[trial.model],
            test_r2[trial.model],
        )
        for trial in trials
    ]
