"""ICU pipelines for cohort selection, hourly token sequences and model training."""

from chartloom.plans.icu.cohort import (
    cohort_attrition,
    cohort_class_balance,
    icu_cohort,
)
from chartloom.plans.icu.deployment import score_patients, train_mortality_scorer
from chartloom.plans.icu.episodes import (
    decode_episode_tokens,
    episode_build_report,
    episode_sequences,
    episode_sequences_by_horizon,
    episode_vocabulary,
    hourly_rollup,
    measurement_tokens,
    padded_episode_batches,
    stay_token_sequences,
    train_fitted_tokens,
    windowed_measurements,
)
from chartloom.plans.icu.grid import hourly_feature_grid
from chartloom.plans.icu.items import (
    approx_decile_edges,
    approx_item_coverage,
    decile_edges,
    measurement_zscores,
    update_decile_edges,
)
from chartloom.plans.icu.patient_map import episode_patient_map
from chartloom.plans.icu.staged import bucketed_measurements
from chartloom.plans.icu.updates import update_episode_sequences

__all__ = [
    "approx_decile_edges",
    "approx_item_coverage",
    "bucketed_measurements",
    "cohort_attrition",
    "cohort_class_balance",
    "decile_edges",
    "decode_episode_tokens",
    "episode_build_report",
    "episode_patient_map",
    "episode_sequences",
    "episode_sequences_by_horizon",
    "episode_vocabulary",
    "hourly_feature_grid",
    "hourly_rollup",
    "icu_cohort",
    "measurement_tokens",
    "measurement_zscores",
    "padded_episode_batches",
    "score_patients",
    "stay_token_sequences",
    "train_fitted_tokens",
    "train_mortality_scorer",
    "update_decile_edges",
    "update_episode_sequences",
    "windowed_measurements",
]
