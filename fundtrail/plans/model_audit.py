"""Jobs that publish and explain the classifier for auditors and investigators."""

from __future__ import annotations

import time
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fundtrail.functions import literals, metrics
from fundtrail.models import forest
from fundtrail.models.classifiers import (
    Scorer,
    boosted_trees,
    repartition_by_account,
    positive_class_weight,
)
from fundtrail.models.forest import Forest
from fundtrail.operators import labels, training_table
from fundtrail.operators.grouping import aggregate
from fundtrail.plans.classifiers import fit_boosted_trees
from fundtrail.plans.inputs import (
    build_active_account_table,
    build_inputs_with_class,
    read_account_lists,
    build_unlabelled_table,
)
from fundtrail.settings import RULES, TREES, TransferRules, TreeSettings
from fundtrail.sources import files, scratch
from fundtrail.sources.schemas import SchemaError
from fundtrail.sources.versions import latest_output_path, publish_version

_MISSING_VALUE_EXPR = "double('NaN')"


def publish_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: TreeSettings = TREES,
    rules: TransferRules = RULES,
) -> DataFrame:
    """Fit boosted trees on all listed accounts, distinguishing missing values from zeros, and publish the node table.

    ``nodes.parquet`` follows the schema in ``models.forest`` and counts the listed accounts that reach each
    node. ``inputs.json`` lists the input names in order, and ``settings.json`` includes the training time per tree.
    """
    model_inputs = training_table.assemble_inputs(
        build_active_account_table(spark, data_dir, rules), missing=_MISSING_VALUE_EXPR
    )
    accounts = scratch.compact(
        labels.with_list_class(model_inputs, *read_account_lists(spark, data_dir))
    )
    positive_weight = positive_class_weight(
        accounts.selectExpr("list_class", "false AS held_out")
    )
    labelled_accounts = accounts.filter("list_class != 'unlisted'").selectExpr(
        "acct", "inputs", f"{labels.SEED_LABEL_EXPR} AS label"
    )
    input_names = training_table.input_names()
    inputs_with_missing = forest.find_inputs_with_missing(labelled_accounts)
    examples = repartition_by_account(
        forest.encode_missing_values(labelled_accounts, inputs_with_missing),
        labelled_accounts.count(),
    )

    start_time = time.monotonic()
    gbt_model = Scorer.fit(
        boosted_trees(trees), examples, input_names, positive_weight
    ).model.stages[-1]
    fit_metadata = {
        "positive_weight": positive_weight,
        "seconds_per_tree": (time.monotonic() - start_time) / gbt_model.getNumTrees,
    }
    nodes = Forest(
        forest.extract_node_table(spark, gbt_model, inputs_with_missing),
        len(input_names),
    ).counted(labelled_accounts)
    with publish_version(spark, out_dir) as version_dir:
        files.write_json(spark, f"{version_dir}/inputs.json", input_names)
        files.write_json(
            spark,
            f"{version_dir}/settings.json",
            asdict(trees) | fit_metadata | {"trees_kept": gbt_model.getNumTrees},
        )
        return files.write_parquet(nodes, f"{version_dir}/nodes.parquet")


def score_with_published_model(
    spark: SparkSession, data_dir: str, model_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Score every account that has features or an embedding, using only the published node table."""
    version_dir = latest_output_path(spark, model_dir)
    input_names = training_table.input_names()
    if files.read_json(spark, f"{version_dir}/inputs.json") != input_names:
        raise SchemaError(f"the model in {version_dir} was fitted on other inputs")
    log_odds = Forest(
        spark.read.parquet(f"{version_dir}/nodes.parquet"), len(input_names)
    ).log_odds()
    accounts = training_table.assemble_inputs(
        build_unlabelled_table(spark, data_dir, rules), missing=_MISSING_VALUE_EXPR
    )
    scored_accounts = accounts.select("acct", log_odds.alias("log_odds"))
    return scored_accounts.selectExpr("*", f"{metrics.sigmoid('log_odds')} AS score")


def explain_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: TreeSettings = TREES,
    reasons: int = 5,
    rules: TransferRules = RULES,
) -> DataFrame:
    """Decompose each ``boosted_trees_scores`` score into per-input contributions and list the top contributors.

    The log-odds equal ``base_value`` (the mean over the training accounts) plus the sum of ``contributions``.
    ``importance.json`` ranks the inputs by their mean absolute contribution.
    """
    input_names = training_table.input_names()
    with publish_version(spark, out_dir) as version_dir:
        scorer, accounts = fit_boosted_trees(
            build_inputs_with_class(spark, data_dir, rules), trees, version_dir
        )
        raw_ensemble = Forest(
            forest.extract_node_table(spark, scorer.model.stages[-1]), len(input_names)
        )
        nodes_with_counts = raw_ensemble.counted(
            accounts.filter("list_class != 'unlisted' AND NOT held_out")
        )
        ensemble = Forest(
            files.write_parquet(nodes_with_counts, f"{version_dir}/nodes.parquet"),
            len(input_names),
        )
        explanations = scorer.score(
            accounts.withColumn("contributions", ensemble.contributions())
        ).selectExpr(
            "acct",
            "list_class",
            "held_out",
            "score",
            f"{literals.double(ensemble.base_value)} AS base_value",
            "contributions",
        )
        explanations = explanations.withColumn(
            "reasons", forest.top_contributing_inputs(input_names, reasons)
        )
        explanations = files.write_parquet(
            explanations, f"{version_dir}/explanations.parquet"
        )
        contributions = explanations.selectExpr(
            "posexplode(contributions) AS (place, credit)"
        )
        importances = sorted(
            aggregate(contributions, ["place"], mean="avg(abs(credit))").collect(),
            key=lambda row: -row.mean,
        )
        files.write_json(
            spark,
            f"{version_dir}/importance.json",
            {input_names[index]: importance for index, importance in importances},
        )
    return explanations
