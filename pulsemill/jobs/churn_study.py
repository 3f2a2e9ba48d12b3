"""Train and compare churn models, and explain their highest-risk predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED
from pulsemill.functions.columns import literal_array
from pulsemill.jobs.churn_data import (
    FEED_CHURN_CONFIG,
    ROW_KEY,
    UNUSED,
    ChurnConfig,
    balance_then_split,
    prepare_sampling_table,
    split_then_balance,
)
from pulsemill.ml.classifiers import (
    TERMS,
    fit_boosted_trees,
    fit_logistic,
    score_logistic,
    score_trees,
)
from pulsemill.ml.features import FEATURES, get_feature_blocks
from pulsemill.ml.shapley import Explanation, sampled_shapley, summarize_shapley_values
from pulsemill.ml.stages import save_model
from pulsemill.ml.tree_shapley import save_trees, tree_shapley
from pulsemill.operators.churn import LABEL, class_balance
from pulsemill.operators.metrics import binary_metrics
from pulsemill.operators.ranking import top_scored
from pulsemill.operators.sampling import (
    SPLIT,
    TEST,
    TRAIN,
    repartition_deterministically,
    sample_rows,
)
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import run_concurrently, compute_task_count
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.tables import read_table, write_table

TREE = "tree"
LOGISTIC = "logistic"

NUM_TOP_RISK_ROWS = 40
NUM_BACKGROUND_ROWS = 10

# Training makes 100+ passes over the data, so each task needs enough rows to justify its startup overhead.
_TRAIN_ROWS_PER_TASK = (10_000, 1_000_000)
_SCORERS = {TREE: score_trees, LOGISTIC: score_logistic}
_EXPLANATION_BASE_SCHEMA = (
    "risk_rank int, feature string, impression_id bigint, probability double"
)
_LOG_ODDS_TERMS_SCHEMA = "intercept double, term double, background_terms array<double>"
_EXPLANATION_SCHEMAS = {
    TREE: f"{_EXPLANATION_BASE_SCHEMA}, base_value double, shapley_value double",
    LOGISTIC: f"{_EXPLANATION_BASE_SCHEMA}, {_LOG_ODDS_TERMS_SCHEMA}, base_value double, shapley_value double",
}


class ChurnStudy:
    """Fit the requested churn models on the training split, then evaluate and explain them.

    If the training split is missing a class, no models are fitted: probabilities are null and explanations are empty.
    """

    def __init__(
        self,
        rows: DataFrame,
        model_names: Sequence[str],
        folder: str,
        seed: int = DEFAULT_SEED,
        settings: ChurnConfig = FEED_CHURN_CONFIG,
    ):
        self._spark = rows.sparkSession
        self._rows = rows
        self._names = model_names
        self._folder = folder
        self._seed = seed
        self._settings = settings
        self.models = self._fit()

    def scores(self) -> DataFrame:
        """Return each row's label and split, with each model's churn probability as ``<name>_probability``."""
        scored_df = self._rows
        probability_cols = {name: f"{name}_probability" for name in self._names}
        for name, column in probability_cols.items():
            if self.models:
                scored_df = _SCORERS[name](scored_df, self.models[name], column)
            else:
                scored_df = scored_df.withColumn(column, F.lit(None).cast("double"))
        return scored_df.select(
            "impression_id", LABEL, SPLIT, *probability_cols.values()
        )

    def compare(self, scores_df: DataFrame) -> DataFrame:
        """Return ``(model, train_auc, test_auc, accuracy, precision, recall)``; the last three use the test split."""
        probability_cols = [
            F.col(f"{name}_probability").alias(name) for name in self._names
        ]
        long_df = scores_df.filter(F.col(SPLIT) != UNUSED).unpivot(
            [LABEL, SPLIT], probability_cols, "model", "probability"
        )
        metrics_df = binary_metrics(
            long_df, "probability", F.col(LABEL) == 1, by=["model", SPLIT]
        )
        outputs = {"train_auc": (TRAIN, "auc"), "test_auc": (TEST, "auc")}
        outputs |= {name: (TEST, name) for name in ("accuracy", "precision", "recall")}
        return metrics_df.groupBy("model").agg(
            *[
                F.max(F.when(F.col(SPLIT) == split, F.col(metric))).alias(name)
                for name, (split, metric) in outputs.items()
            ]
        )

    def explain(self, model_name: str) -> DataFrame:
        """Return per-feature Shapley values for the highest-risk test rows that the model predicts will churn."""
        empty_df = create_local_dataframe(
            self._spark, [], _EXPLANATION_SCHEMAS[model_name]
        )
        if not self.models:
            return empty_df
        explain_fn = (
            self._explain_trees if model_name == TREE else self._explain_logistic
        )
        return explain_fn(
            self.models[model_name], self._rows.filter(F.col(SPLIT) == TEST)
        ).select(empty_df.columns)

    def report(self) -> DataFrame:
        """Save the models, write the report tables and return the written ``scores`` table."""

        def write_scores() -> DataFrame:
            scores_df = write_table(self.scores(), self._folder, "scores")
            write_table(self.compare(scores_df), self._folder, "comparison")
            return scores_df

        def write_explanation(model_name: str) -> None:
            shapley_df = write_table(
                self.explain(model_name), self._folder, f"{model_name}_riskiest"
            )
            write_table(
                summarize_explanations({model_name: shapley_df}),
                self._folder,
                f"{model_name}_summary",
            )

        actions = {
            f"explain {name}": partial(write_explanation, name) for name in self._names
        }
        actions["scores"] = write_scores
        actions["balance"] = partial(
            write_table, class_balance(self._rows), self._folder, "balance"
        )
        for name, model in self.models.items():
            actions[f"save {name}"] = partial(
                save_model, self._spark, model, f"{self._folder}/{name}_model"
            )
        return run_concurrently(self._spark, actions)["scores"]

    def _fit(self) -> dict[str, PipelineModel]:
        train_df = self._rows.filter(F.col(SPLIT) == TRAIN)
        num_churned, num_retained, _ = class_balance(train_df).first()
        if not num_churned or not num_retained:
            return {}
        num_partitions = compute_task_count(
            num_churned + num_retained, *_TRAIN_ROWS_PER_TASK
        )
        train_df = materialize(
            repartition_deterministically(train_df, ROW_KEY, self._seed, num_partitions)
        )
        settings = self._settings
        tree_params = {
            "trees": settings.trees,
            "depth": settings.depth,
            "rate": settings.rate,
        }
        fit_fns = {
            TREE: partial(
                fit_boosted_trees,
                train_df,
                settings.features,
                LABEL,
                self._seed,
                **tree_params,
            ),
            LOGISTIC: partial(fit_logistic, train_df, settings.features, LABEL),
        }
        return run_concurrently(
            self._spark, {name: fit_fns[name] for name in self._names}
        )

    def _explain_trees(self, model: PipelineModel, test_df: DataFrame) -> DataFrame:
        leaves = save_trees(
            self._spark, model.stages[-1], f"{self._folder}/explained_trees"
        )
        return _explain_top_risk_rows(
            model,
            score_trees(test_df, model, "probability"),
            tree_shapley(FEATURES, leaves),
        )

    def _explain_logistic(self, model: PipelineModel, test_df: DataFrame) -> DataFrame:
        """Compute Shapley values per source column by replacing its log-odds term with the background's."""
        intercept = model.stages[-1].intercept
        sample_df = score_logistic(
            sample_rows(test_df, ROW_KEY, self._seed, NUM_BACKGROUND_ROWS),
            model,
            "probability",
        )
        sampled_terms = [
            terms for _, terms in sorted(sample_df.select("draw", TERMS).collect())
        ]
        # An empty test split has no rows to explain, so a placeholder background is sufficient.
        background = np.array(sampled_terms or [[0.0] * len(self._settings.features)])

        def predict_proba(terms: np.ndarray) -> np.ndarray:
            return (1 + np.tanh((intercept + terms.sum(axis=1)) / 2)) / 2

        explanation = sampled_shapley(TERMS, predict_proba, background, self._seed)
        shapley_df = _explain_top_risk_rows(
            model, score_logistic(test_df, model, "probability"), explanation
        )
        return shapley_df.withColumns(
            {
                "intercept": F.lit(intercept),
                "term": F.get(TERMS, "slot"),
                "background_terms": F.get(
                    literal_array(background.T.tolist(), "array<double>"), "slot"
                ),
            }
        )


def _explain_top_risk_rows(
    model: PipelineModel, scored_df: DataFrame, explanation: Explanation
) -> DataFrame:
    top_risk_df = top_scored(
        scored_df, "probability", "impression_id", NUM_TOP_RISK_ROWS
    ).withColumnRenamed("rank", "risk_rank")
    shapley_df = top_risk_df.select(
        "*", F.posexplode(explanation.values).alias("slot", "shapley_value")
    )
    feature_name = F.get(literal_array(get_feature_blocks(model), "string"), "slot")
    return shapley_df.withColumns(
        {"feature": feature_name, "base_value": F.lit(explanation.base_value)}
    )


def summarize_explanations(explanations: dict[str, DataFrame]) -> DataFrame:
    """Aggregate each model's explanations with ``summarize_shapley_values``."""
    model_dfs = [
        df.select(F.lit(name).alias("model"), "feature", "shapley_value")
        for name, df in explanations.items()
    ]
    return summarize_shapley_values(
        reduce(DataFrame.unionByName, model_dfs), by=["model"]
    )


def run_boosted_study(
    spark: SparkSession,
    impressions_path: str,
    report_folder: str,
    seed: int = DEFAULT_SEED,
    settings: ChurnConfig = FEED_CHURN_CONFIG,
) -> DataFrame:
    """Train boosted trees on class-balanced churn data, evaluate them and explain the highest-risk rows."""
    split_df = balance_then_split(
        prepare_sampling_table(read_table(spark, impressions_path), settings), seed
    )
    return ChurnStudy(split_df, [TREE], report_folder, seed, settings).report()


def run_model_comparison(
    spark: SparkSession,
    impressions_path: str,
    report_folder: str,
    seed: int = DEFAULT_SEED,
    by_user: bool = False,
    settings: ChurnConfig = FEED_CHURN_CONFIG,
) -> DataFrame:
    """Compare boosted trees with logistic regression on a test split that is not resampled, and explain both.

    If ``by_user`` is set, the data is split by user so that no test user appears in the training split.
    """
    sampling_df = prepare_sampling_table(read_table(spark, impressions_path), settings)
    split_df = split_then_balance(sampling_df, seed, settings.user if by_user else None)
    return ChurnStudy(
        split_df, [TREE, LOGISTIC], report_folder, seed, settings
    ).report()
