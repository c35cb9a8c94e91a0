"""Medical code lookups, hierarchy rollups and mappings between vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.ontology import (
    CODE_KEYS,
    build_crosswalk,
    rollup_hierarchy_counts,
    list_ancestors,
    lookup_codes,
    map_codes,
    collect_mapped_codes_per_visit,
    reverse_crosswalk,
)
from chartloom.plans.records.dataset import read_dataset
from chartloom.sources.coded_tables import (
    DIAGNOSES,
    PRESCRIPTIONS,
    PROCEDURES,
    load_stacked_events,
)
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_parquet, scan_tables

DRUG_CLASS_LEVEL = 3


def read_ccs_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk from ICD-9 diagnoses and procedures to their clinical (CCS) groups."""
    ontology = scan_parquet(spark, data_dir, "medical_codes")
    return build_crosswalk(ontology, "ICD9CM", "CCSCM").unionByName(
        build_crosswalk(ontology, "ICD9PROC", "CCSPROC")
    )


def drug_classes(
    spark: SparkSession, data_dir: str, level: int = DRUG_CLASS_LEVEL
) -> DataFrame:
    """Return the crosswalk from drug products (NDC) to drug classes (ATC) at the given ``level``."""
    return build_crosswalk(
        scan_parquet(spark, data_dir, "medical_codes"), "NDC", "ATC", level
    )


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw code with its standard form, whether it is in the ontology, its attributes and its row count."""
    visit_codes, ontology = scan_tables(spark, data_dir, "visit_codes", "medical_codes")
    code_counts = (
        load_stacked_events(visit_codes)
        .groupBy(CODE_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    attributes = ["name", "description", "indication"]
    return lookup_codes(code_counts, ontology, attributes).select(
        *CODE_KEYS, "standard_code", "known", *attributes, "n_rows"
    )


def code_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each code, with their names and distances from the code."""
    ontology = scan_parquet(spark, data_dir, "medical_codes")
    ancestor_names = ontology.select(
        "vocabulary",
        F.col("code").alias("ancestor"),
        F.col("name").alias("ancestor_name"),
    )
    ancestors = list_ancestors(ontology).join(
        ancestor_names, ["vocabulary", "ancestor"], "left"
    )
    return ancestors.select(*CODE_KEYS, "ancestor", "depth", "ancestor_name")


def map_codes_to_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each visit's diagnoses and procedures to CCS groups and count unmapped events."""
    events = read_dataset(spark, data_dir, [DIAGNOSES, PROCEDURES]).events
    mapped = collect_mapped_codes_per_visit(
        events, read_ccs_crosswalk(spark, data_dir), "group_codes"
    )
    return mapped.select(
        "hadm_id", "source_table", "subject_id", "group_codes", "n_events", "n_unmapped"
    )


def map_drugs_to_atc3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each visit's prescribed products to ATC level 3 drug classes and count unmapped events."""
    events = read_dataset(spark, data_dir, [PRESCRIPTIONS]).events
    mapped = collect_mapped_codes_per_visit(
        events, drug_classes(spark, data_dir), "atc3"
    )
    return mapped.select("hadm_id", "subject_id", "atc3", "n_events", "n_unmapped")


def reverse_drug_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NDC codes, prescription count and distinct patient count for each RxNorm concept."""
    visit_codes, ontology = scan_tables(spark, data_dir, "visit_codes", "medical_codes")
    crosswalk = snapshot(build_crosswalk(ontology, "NDC", "RxNorm"))
    ndc_codes = F.sort_array(F.collect_list("mapped_code")).alias("ndc_codes")
    concepts = lookup_codes(
        reverse_crosswalk(crosswalk).groupBy(CODE_KEYS).agg(ndc_codes),
        ontology,
        ["name"],
    )

    prescription_counts = (
        load_stacked_events(visit_codes, [PRESCRIPTIONS])
        .groupBy(*CODE_KEYS, "subject_id")
        .count()
    )
    usage_stats = (
        map_codes(prescription_counts, crosswalk)
        .groupBy(F.col("mapped_code").alias("code"))
        .agg(
            F.sum("count").alias("n_prescriptions"),
            F.count_distinct("subject_id").alias("n_patients"),
        )
    )
    count_cols = ["n_prescriptions", "n_patients"]
    joined = concepts.join(usage_stats, "code", "left").fillna(0, count_cols)
    return joined.select(
        F.col("code").alias("rxnorm_code"), "name", "ndc_codes", *count_cols
    )


def diagnosis_hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, visits and patients under each diagnosis code and chapter to help choose a rollup level."""
    ontology = scan_parquet(spark, data_dir, "medical_codes").filter(
        F.col("vocabulary") == "ICD9CM"
    )
    return rollup_hierarchy_counts(
        read_dataset(spark, data_dir, [DIAGNOSES]).events, ontology
    ).drop("vocabulary")
