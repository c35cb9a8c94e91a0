"""Feature engineering and modelling jobs based on the diagnosis categories of visits."""

from chartloom.plans.diagnoses.epochs import epoch_training_log
from chartloom.plans.diagnoses.explanations import heart_failure_explanations
from chartloom.plans.diagnoses.heart_failure import (
    heart_failure_grid_search,
    heart_failure_model,
    heart_failure_records,
)
from chartloom.plans.diagnoses.mortality import (
    last_visit_mortality_model,
    mortality_perceptron,
    visit_history_mortality_model,
)
from chartloom.plans.diagnoses.representations import (
    diagnosis_category_vectors,
    patient_clusters,
    patient_sequence_embeddings,
)
from chartloom.plans.diagnoses.synthesis import synthetic_patient_records
from chartloom.plans.diagnoses.tuning import halving_model_search
from chartloom.plans.diagnoses.visits import (
    diagnosis_cohort_stats,
    diagnosis_visit_table,
    frequent_code_sequences,
    patient_multi_hot,
    visit_sequences,
)

__all__ = [
    "diagnosis_category_vectors",
    "diagnosis_cohort_stats",
    "diagnosis_visit_table",
    "epoch_training_log",
    "frequent_code_sequences",
    "halving_model_search",
    "heart_failure_explanations",
    "heart_failure_grid_search",
    "heart_failure_model",
    "heart_failure_records",
    "last_visit_mortality_model",
    "mortality_perceptron",
    "patient_clusters",
    "patient_multi_hot",
    "patient_sequence_embeddings",
    "synthetic_patient_records",
    "visit_history_mortality_model",
    "visit_sequences",
]
