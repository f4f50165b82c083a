"""Round win probability for the defenders, at round start and after every death.

Both models are logistic regressions. Each is trained on dates before a cutoff, saved to the
warehouse, and then loaded to score dates on or after the cutoff.
"""

import uuid
from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import date_segment
from replaylake.game import ROUND_KEY, TEAM_SIZE, get_decided_rounds
from replaylake.operators.keyed import ROW_ID
from replaylake.plans.analytics.situations import build_round_states
from replaylake.runtime import materialize
from replaylake.sources.inputs import read_input, read_inputs
from replaylake.sources.warehouse import Warehouse

TRAINING_CUTOFF = date(2022, 1, 25)

Features = Mapping[str, str]

_EQUIPMENT_LEAD = (
    "(double(ct_freeze_time_end_eq_val) - t_freeze_time_end_eq_val) / 10000"
)

# Every feature is 0 when the sides are even. Missing values are also imputed as 0.
START_FEATURES: Features = {
    "equipment_lead": _EQUIPMENT_LEAD,
    "spending_lead": "(double(ct_round_spend_money) - t_round_spend_money) / 10000",
    "score_lead": "(double(ct_score) - t_score) / 4",
}
LIVE_FEATURES: Features = {
    "player_lead": "ct_alive - t_alive",
    "player_ratio": "ln((ct_alive + 0.5d) / (t_alive + 0.5d))",
    "defenders_wiped_out": "int(ct_alive = 0)",
    "attackers_wiped_out": "int(t_alive = 0)",
    "bomb_planted": "int(bomb_planted)",
    "equipment_lead": _EQUIPMENT_LEAD,
    "equipment_lead_in_play": f"{_EQUIPMENT_LEAD} * (ct_alive + t_alive) / {2 * TEAM_SIZE}",
}

# Clip features so that extreme outliers from parsing errors do not dominate the fit.
_FEATURE_LIMIT = 5


def train(examples: DataFrame, features: Features, model_path: str) -> None:
    """Fit a model predicting ``ct_won`` from ``features`` and save it to a new ``model_path``.

    One synthetic win and one synthetic loss with all-zero features act as a prior, so training
    succeeds even on empty or single-class data.
    """
    observed = examples.selectExpr(
        f"array({', '.join(_clipped_feature_exprs(features))}) AS x", "ct_won"
    )
    prior = examples.sparkSession.sql(
        f"SELECT array_repeat(0d, {len(features)}), explode(array(true, false))"
    )
    training_df = observed.union(prior).select(
        array_to_vector("x").alias("features"),
        observed["ct_won"].cast("double").alias("label"),
    )
    LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_df).save(model_path)


def predict(df: DataFrame, features: Features, model_path: str) -> DataFrame:
    """Add ``p_ct_win`` from a saved model, using a SQL expression instead of ML vectors."""
    model = LogisticRegressionModel.load(model_path)
    terms = zip(model.coefficients, _clipped_feature_exprs(features), strict=True)
    log_odds = " + ".join(
        [f"{model.intercept:.17e}d", *(f"{w:.17e}d * {x}" for w, x in terms)]
    )
    return df.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS p_ct_win")


def backtest(
    warehouse: Warehouse,
    model_name: str,
    examples: DataFrame,
    features: Features,
    cutoff: date,
) -> DataFrame:
    """Train a new model version on examples before ``cutoff`` and score those on or after it."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model_path = f"{warehouse.root}/models/{model_name}/{version}"
    examples = materialize(examples)
    train(examples.filter(f"{date_segment()} < '{cutoff}'"), features, model_path)
    return predict(
        examples.filter(f"{date_segment()} >= '{cutoff}'"), features, model_path
    )


def _clipped_feature_exprs(features: Features) -> list[str]:
    return [
        f"greatest(least(coalesce(double({expr}), 0), {_FEATURE_LIMIT}), -{_FEATURE_LIMIT})"
        for expr in features.values()
    ]


def round_win_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each round's winner from the features available at the end of freeze time."""
    rounds = get_decided_rounds(read_input(spark, data_dir, "raw_rounds"))
    side_columns = ("score", "freeze_time_end_eq_val", "round_spend_money")
    examples = rounds.selectExpr(
        *ROUND_KEY,
        *(f"{side}_{column}" for side in ("ct", "t") for column in side_columns),
        "winning_side = 'CT' AS ct_won",
    )
    warehouse = Warehouse(spark, warehouse_dir)
    predictions = backtest(warehouse, "round_win", examples, START_FEATURES, cutoff)
    return predictions.select(*ROUND_KEY, "ct_won", "p_ct_win")


def live_win_probability(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the defenders' win probability after every death, for win-probability curves."""
    inputs = read_inputs(spark, data_dir, "raw_kills", "raw_bomb_events", "raw_rounds")
    states = build_round_states(*inputs)
    predictions = backtest(
        Warehouse(spark, warehouse_dir), "live_win", states, LIVE_FEATURES, cutoff
    )
    return predictions.selectExpr(
        *ROW_ID,
        "round_num",
        "int(ct_deaths) AS ct_deaths",
        "int(t_deaths) AS t_deaths",
        "ct_won",
        "p_ct_win",
    )
