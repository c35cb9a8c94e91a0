"""End-to-end training and evaluation of the next-visit mortality and drug recommendation models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName
from chartloom.functions.arrays import multi_hot
from chartloom.functions.numeric import predict_label
from chartloom.models.classifiers import grid_search
from chartloom.models.network import TrainingConfig, Weights, initial_weights
from chartloom.models.training import (
    apply_networks,
    max_networks_per_pass,
    compute_base_rates,
    trainer_for,
)
from chartloom.operators.cohort import VISIT_KEYS
from chartloom.operators.multilabel import multilabel_scores
from chartloom.operators.ontology import collect_mapped_codes_per_visit
from chartloom.operators.sampling import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    TRAIN_VAL_TEST,
    VAL,
    split_by_patient,
)
from chartloom.operators.shaping import require_min_length, union_all
from chartloom.operators.tasks import label_by_next_visit
from chartloom.operators.visits import add_prior_codes
from chartloom.operators.vocabulary import build_vocabulary, encode_tokens
from chartloom.plans.experiments import (
    filter_split,
    publish_classifier,
    report_fits,
    save_network,
)
from chartloom.plans.records.dataset import read_dataset
from chartloom.plans.records.samples import read_treated_visits
from chartloom.plans.records.terminology import read_ccs_crosswalk
from chartloom.session import run_concurrently
from chartloom.sources.coded_tables import DIAGNOSES
from chartloom.sources.scratch import snapshot
from chartloom.sources.workspace import Workspace

RECOMMENDER_WIDTH = 64


def _prefix_codes(prefix: str, codes: ColumnOrName) -> Column:
    """Prefix each code so that several lists can be merged into one bag of codes without collisions."""
    return F.transform(codes, lambda code: F.concat(F.lit(f"{prefix}:"), code))


def next_visit_mortality_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalties: Sequence[float] = (10.0, 3.0, 1.0),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict next-visit mortality from the current visit's diagnosis groups, procedures and drugs.

    Runs a grid search over ``penalties`` and keeps the model with the best validation average precision.
    """
    workspace = Workspace(spark, out_dir)
    dataset = read_dataset(spark, data_dir)
    diagnoses = dataset.events.filter(F.col("source_table") == DIAGNOSES)
    diagnosis_groups = collect_mapped_codes_per_visit(
        diagnoses, read_ccs_crosswalk(spark, data_dir), "groups"
    )
    features = F.concat(
        *(_prefix_codes(name, name) for name in ("groups", "procedures", "drugs"))
    ).alias("features")
    labelled = label_by_next_visit(dataset.visits, dataset.events).join(
        diagnosis_groups, VISIT_KEYS
    )
    samples = snapshot(
        require_min_length(labelled, ["groups"]).select(
            "hadm_id", "subject_id", "label", features
        )
    )
    split_df = snapshot(split_by_patient(samples, "subject_id", TRAIN_VAL_TEST, seed))

    param_grid = [{"penalty": penalty} for penalty in penalties]
    best_model, results = grid_search(
        filter_split(split_df, TRAIN),
        filter_split(split_df, VAL),
        param_grid,
        "average_precision",
    )
    workspace.report(
        "next_visit_candidates",
        results.withColumn("penalty", F.lit(list(penalties))[F.col("candidate")]),
    )
    return publish_classifier(workspace, "next_visit_mortality", best_model, split_df)


def _add_history_features(visits: DataFrame) -> DataFrame:
    """Build ``features`` from each visit's diagnoses and procedures plus distinct codes and drugs from prior visits."""
    current_codes = F.concat(
        *(_prefix_codes(name, name) for name in ("conditions", "procedures"))
    )
    with_history = add_prior_codes(
        visits.withColumn(
            "codes", F.concat(current_codes, _prefix_codes("drugs", "drugs"))
        ),
        "codes",
        "earlier",
    )
    features = F.concat(
        current_codes,
        F.transform("earlier", lambda code: F.concat(F.lit("earlier_"), code)),
    )
    return with_history.select(
        "hadm_id", "subject_id", "drugs", features.alias("features")
    )


class _ValidationMonitor:
    """Validates each epoch's weights, buffering a bounded number of epochs per pass and keeping only the best."""

    def __init__(self, validate: Callable[[list[Weights]], DataFrame], metric: str):
        self._validate, self._metric = validate, metric
        self._waiting: list[Weights] = []
        self._n_done = 0
        self._best = None
        self._best_merit = None
        self.reports: list[DataFrame] = []

    def add(self, weights: Weights) -> None:
        self._waiting.append(weights)
        if len(self._waiting) >= max_networks_per_pass(weights):
            self._judge()

    def finish(self, final_weights: Weights) -> Weights:
        if self._waiting or not self.reports:
            self._waiting = self._waiting or [final_weights]
            self._judge()
        return self._best

    def _judge(self) -> None:
        metrics = self._validate(self._waiting).withColumn(
            "epoch_no", F.col("candidate") + self._n_done + 1
        )
        self.reports.append(snapshot(metrics.drop("candidate")))
        scores_by_epoch = dict(
            self.reports[-1].select("epoch_no", F.zeroifnull(self._metric)).collect()
        )
        for epoch_no, weights in enumerate(self._waiting, start=self._n_done + 1):
            if (
                self._best is None
                or scores_by_epoch.get(epoch_no, 0) > self._best_merit
            ):
                self._best, self._best_merit = weights, scores_by_epoch.get(epoch_no, 0)
        self._n_done, self._waiting = self._n_done + len(self._waiting), []


def drug_recommendation_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend drug classes for a visit from its diagnoses and procedures and the patient's history.

    A single multilabel network scores every class in the training set. It is validated after each epoch until the
    loss converges. The checkpoint with the best weighted Jaccard (the earliest on ties) is saved and its test metrics
    are reported. The input and output vocabularies are written to ``drug_features`` and ``drug_classes``.
    """
    workspace = Workspace(spark, out_dir)
    visits = snapshot(_add_history_features(read_treated_visits(spark, data_dir)))
    split_df = split_by_patient(visits, "subject_id", TRAIN_VAL_TEST, seed)
    feature_vocab, class_vocab = run_concurrently(
        spark,
        lambda: workspace.write(
            "drug_features", build_vocabulary(filter_split(split_df, TRAIN), "features")
        ),
        lambda: workspace.write(
            "drug_classes", build_vocabulary(filter_split(split_df, TRAIN), "drugs")
        ),
    )
    inputs = encode_tokens(visits, feature_vocab, "features", "inputs", key=VISIT_KEYS)
    targets = encode_tokens(visits, class_vocab, "drugs", "targets", key=VISIT_KEYS)
    samples = snapshot(
        split_df.drop("features").join(inputs, VISIT_KEYS).join(targets, VISIT_KEYS)
    )

    train_df = filter_split(samples, TRAIN)
    n_classes = class_vocab.count()
    prior = initial_weights(
        feature_vocab.count(),
        RECOMMENDER_WIDTH,
        compute_base_rates(train_df, n_classes),
        seed,
    )

    def evaluate(networks: list[Weights], split_name: str) -> DataFrame:
        scored = apply_networks(filter_split(samples, split_name), networks)
        with_labels = scored.select(
            "candidate", "probabilities", multi_hot("targets", n_classes).alias("truth")
        )
        return multilabel_scores(
            snapshot(with_labels), "probabilities", "truth", ["candidate"]
        )

    monitor = _ValidationMonitor(
        lambda networks: evaluate(networks, VAL), "jaccard_weighted"
    )
    with trainer_for(train_df, prior) as trainer:
        network = trainer.train(prior, TrainingConfig(), after_step=monitor.add)
    best_weights = monitor.finish(network.weights)
    report_fits(workspace, "drug_recommendation", {"recommender": network.progress})
    workspace.report("drug_recommendation_epochs", union_all(monitor.reports))
    save_network(workspace, "drug_recommendation", best_weights)
    workspace.report(
        "drug_recommendation", evaluate([best_weights], TEST).drop("candidate")
    )

    # Safe to collect: the class count is bounded by the network's output size, which was validated at initialization.
    class_names = class_vocab.agg(F.sort_array(F.collect_list("token"))).scalar()
    scored = apply_networks(samples, [best_weights]).withColumns(
        {"drug": class_names, "score": F.col("probabilities")}
    )
    drug_scores = scored.select(
        "hadm_id",
        "subject_id",
        "drugs",
        "split",
        F.arrays_zip("drug", "score").alias("scores"),
    )
    recommended = F.filter("scores", lambda entry: predict_label(entry["score"]) == 1)
    return drug_scores.withColumn("recommended", recommended["drug"])
