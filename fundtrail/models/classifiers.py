"""Training and scoring of MLlib classifiers on an ``inputs`` feature array."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from fundtrail.functions import literals, metrics
from fundtrail.settings import GRAPH, SEED, TREES, GraphSettings, TreeSettings
from fundtrail.sources import files
from fundtrail.sources.schemas import SchemaError
from fundtrail.sources.scratch import checkpoint, temporary_checkpoint

# Fitting runs many short jobs, so near-empty partitions add overhead.
_EXAMPLES_PER_PARTITION = 10_000
_TREES_PER_PLAN = 100
# From this depth on, caching each row's node id is cheaper than sending the tree to every task at every level.
_NODE_CACHE_MIN_DEPTH = 6
MAX_CONCURRENT_FITS = 8


def boosted_trees(settings: TreeSettings = TREES) -> Estimator:
    """Build a gradient-boosted tree classifier, preceded by a validation split stage if one is configured."""
    gbt = GBTClassifier(
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.feature_sample)),
        minInstancesPerNode=settings.min_leaf_rows,
        cacheNodeIds=settings.depth >= _NODE_CACHE_MIN_DEPTH,
        seed=settings.seed,
    )
    if not settings.validation_one_in:
        return gbt
    # Split on a hash of the features so that duplicate rows cannot leak between training and validation.
    validation_expr = (
        f"pmod(xxhash64({settings.seed}, features), {settings.validation_one_in}) = 0"
    )
    gbt.setParams(
        validationIndicatorCol="is_validation",
        validationTol=settings.validation_tolerance,
    )
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {validation_expr} AS is_validation FROM __THIS__"
            ),
            gbt,
        ]
    )


def logistic_regression() -> LogisticRegression:
    """Build a fast baseline. Regularization limits overfitting on 230 features when few accounts are labelled."""
    return LogisticRegression(regParam=0.05, maxIter=20)


def node_mlp(
    graph: GraphSettings = GRAPH, iterations: int = 20, seed: int = SEED
) -> MultilayerPerceptronClassifier:
    """Build an MLP with one hidden layer over an embedding. Early stopping is its only regularization."""
    return MultilayerPerceptronClassifier(
        layers=[graph.memory_dim, graph.node_hidden_dim, 2],
        maxIter=iterations,
        seed=seed,
    )


def _get_stages(classifier: Estimator) -> list:
    return classifier.getStages() if isinstance(classifier, Pipeline) else [classifier]


def with_params(classifier: Estimator, params: Mapping[str, object]) -> Estimator:
    """Return a copy of the classifier with ``params`` set on every stage that supports them."""
    stages = _get_stages(classifier)
    if unknown := [
        name for name in params if not any(stage.hasParam(name) for stage in stages)
    ]:
        raise ValueError(f"the classifier has no parameter {', '.join(unknown)}")
    return Pipeline(stages=[_copy_stage(stage, params) for stage in stages])


def _copy_stage(stage: Estimator, params: Mapping[str, object]) -> Estimator:
    return stage.copy(
        {
            stage.getParam(name): value
            for name, value in params.items()
            if stage.hasParam(name)
        }
    )


def repartition_by_account(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition by ``acct``, sized for ``row_count`` rows.

    Row subsampling depends on row position, so this makes training reproducible.
    """
    return df.repartition(max(2, ceil(row_count / _EXAMPLES_PER_PARTITION)), "acct")


def fit_in_parallel[Case, Result](
    spark: SparkSession, fit: Callable[[Case], Result], cases: Iterable[Case]
) -> list[Result]:
    """Fit the cases concurrently. Each fit is a sequence of short jobs, so overlapping them improves cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), case) for case in cases
        ]
        return [future.result() for future in futures]


def describe_stages(classifier: Estimator) -> list[dict]:
    """Return the class name and explicitly set parameters of each stage."""
    return [
        {
            "kind": type(stage).__name__,
            **{p.name: stage.getOrDefault(p) for p in stage.params if stage.isSet(p)},
        }
        for stage in _get_stages(classifier)
    ]


def positive_class_weight(accounts: DataFrame) -> float:
    """Return the ratio of non-alerted to alerted accounts, excluding the holdout set."""
    alerted_count, other_count = (
        accounts.filter("NOT held_out")
        .selectExpr("count_if(list_class = 'alert')", "count_if(list_class != 'alert')")
        .first()
    )
    if alerted_count == 0:
        raise ValueError("no alerted account is left for training")
    return other_count / alerted_count


@dataclass(frozen=True)
class Scorer:
    """A fitted classifier and the ordered names of its input features."""

    model: PipelineModel
    input_names: Sequence[str]

    @classmethod
    def fit(
        cls,
        classifier: Estimator,
        examples: DataFrame,
        input_names: Sequence[str],
        positive_weight: float = 1.0,
    ) -> Scorer:
        """Fit a copy of the classifier on ``acct``, ``inputs`` and a 0/1 ``label``, keeping the existing partitioning.

        The classifier may be any estimator or pipeline that reads ``features`` and ``label`` and writes
        ``probability``. Positive examples get ``positive_weight`` if it supports sample weights.
        """
        weight_expr = f"if(label = 1, {literals.double(positive_weight)}, 1D) AS weight"
        train_df = examples.sortWithinPartitions("acct").withColumn(
            "features", array_to_vector("inputs")
        )
        # Checkpoint to truncate the lineage, which each of a fit's hundreds of jobs would otherwise ship to its tasks.
        with temporary_checkpoint(
            train_df.selectExpr("features", "label", weight_expr)
        ) as train_df:
            label_counts = train_df.selectExpr(
                "count_if(label = 0)", "count_if(label = 1)"
            ).first()
            if 0 in tuple(label_counts):
                raise ValueError(
                    f"no training account has label {tuple(label_counts).index(0)}"
                )
            weighted_stages = [
                _copy_stage(stage, {"weightCol": "weight"})
                for stage in _get_stages(classifier)
            ]
            return cls(
                Pipeline(stages=weighted_stages).fit(train_df), list(input_names)
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``inputs`` with ``score``, the probability of label 1."""
        scored = self.model.transform(
            df.withColumn("features", array_to_vector("inputs"))
        )
        passthrough_cols = [name for name in df.columns if name != "inputs"]
        return scored.select(
            *passthrough_cols, vector_to_array("probability")[1].alias("score")
        )

    def staged_scores(self, df: DataFrame) -> DataFrame:
        """Score each row after every boosting iteration, replacing ``inputs`` with ``n_trees`` and ``score``."""
        *preprocessing, gbt_model = self.model.stages
        if not isinstance(gbt_model, GBTClassificationModel):
            raise ValueError("only boosted trees can be scored tree by tree")
        passthrough_cols = [name for name in df.columns if name != "inputs"]
        df = PipelineModel(preprocessing).transform(
            df.withColumn("features", array_to_vector("inputs"))
        )
        df = df.selectExpr(
            *passthrough_cols,
            f"{gbt_model.getFeaturesCol()} AS features",
            "array(0D) AS margins",
        )
        score_dfs = []
        for tree_batch in batched(
            enumerate(zip(gbt_model.trees, gbt_model.treeWeights)), _TREES_PER_PLAN
        ):
            df = df.selectExpr(
                *passthrough_cols,
                "features",
                "array(element_at(margins, -1)) AS margins",
            )
            for _, (tree, weight) in tree_batch:
                margin = (
                    f"element_at(margins, -1) + {literals.double(weight)} * prediction"
                )
                df = tree.transform(df).selectExpr(
                    *passthrough_cols,
                    "features",
                    f"array_append(margins, {margin}) AS margins",
                )
            df = checkpoint(df)
            staged = df.selectExpr(
                *passthrough_cols, "posexplode(margins) AS (place, margin)"
            ).filter("place > 0")
            score = metrics.sigmoid("(2 * margin)")
            score_dfs.append(
                staged.selectExpr(
                    *passthrough_cols,
                    f"{tree_batch[0][0]} + place AS n_trees",
                    f"{score} AS score",
                )
            )
        return reduce(DataFrame.union, score_dfs)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.save(f"{folder}/model")
        files.write_json(spark, f"{folder}/inputs.json", self.input_names)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, input_names: Sequence[str]
    ) -> Scorer:
        """Load a saved model, raising ``SchemaError`` unless it was fitted on exactly ``input_names``."""
        if files.read_json(spark, f"{folder}/inputs.json") != list(input_names):
            raise SchemaError(f"the model in {folder} was fitted on other inputs")
        return cls(PipelineModel.load(f"{folder}/model"), list(input_names))
