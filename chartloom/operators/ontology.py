"""Ontology table operations: code lookups, hierarchy traversal and crosswalks between vocabularies.

An ontology has one row per ``vocabulary`` and ``code``, with its ``parent_code`` and its ``maps_to`` targets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order
from chartloom.functions.codes import normalize_icd9
from chartloom.operators.cohort import VISIT_KEYS
from chartloom.operators.shaping import union_all
from chartloom.operators.visits import EVENT_ORDER, first_occurrence_key
from chartloom.sources.scratch import snapshot

CODE_KEYS = ["vocabulary", "code"]

# Maps a source vocabulary to a target vocabulary, or to a list of vocabularies to chain in order. Within a list, a
# (vocabulary, level) pair also rolls the codes up: {"ICD9CM": "CCSCM", "NDC": ["RxNorm", ["ATC", 3]]}.
CodeMappings = Mapping[str, str | Sequence[str | tuple[str, int]]]


def _join_on_standard_code(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    standardized = df.withColumn("standard_code", normalize_icd9("code", "vocabulary"))
    return standardized.join(
        lookup.withColumnRenamed("code", "standard_code"),
        ["vocabulary", "standard_code"],
        how,
    )


def lookup_codes(
    df: DataFrame, ontology: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add each code's dotted ``standard_code``, whether it is ``known`` in its vocabulary, and its ``attributes``."""
    joined = _join_on_standard_code(
        df, ontology.select(*CODE_KEYS, F.lit(True).alias("known"), *attributes), "left"
    )
    return joined.select(
        *df.columns,
        "standard_code",
        F.col("known").isNotNull().alias("known"),
        *attributes,
    )


def build_code_paths(ontology: DataFrame) -> DataFrame:
    """Build each code's ``path`` from itself up through its ancestors, stopping before a cycle repeats a code.

    A parent with no row of its own ends the path. Each iteration appends the path of the current last code
    (pointer doubling), so a hierarchy of depth d takes about log2(d) joins.
    """
    has_parent = F.coalesce(F.col("parent_code") != F.col("code"), F.lit(False))
    initial_path = F.when(has_parent, F.array("code", "parent_code")).otherwise(
        F.array("code")
    )
    paths = ontology.select(
        *CODE_KEYS, initial_path.alias("path"), has_parent.alias("open")
    )
    while not paths.filter("open").isEmpty():
        suffixes = paths.toDF("vocabulary", "tip", "onward", "onward_open")
        prefixes = paths.withColumn(
            "tip",
            F.when(F.col("open"), F.element_at("path", -1)).otherwise(F.col("code")),
        )
        extended_path = F.coalesce(F.array_union("path", "onward"), "path")
        is_acyclic = F.size(extended_path) == F.size("path") + F.size("onward") - 1
        can_extend = F.coalesce(F.col("onward_open") & is_acyclic, F.lit(False))
        joined = prefixes.join(suffixes, ["vocabulary", "tip"], "left")
        paths = snapshot(
            joined.select(
                *CODE_KEYS, extended_path.alias("path"), can_extend.alias("open")
            )
        )
    return paths.drop("open")


def list_ancestors(ontology: DataFrame) -> DataFrame:
    """Return one row per code and ``ancestor``, with its ``depth`` (1 for the parent)."""
    return (
        build_code_paths(ontology)
        .select(*CODE_KEYS, F.posexplode("path").alias("depth", "ancestor"))
        .filter("depth > 0")
    )


def build_crosswalk(
    ontology: DataFrame, source: str, target: str, level: int | None = None
) -> DataFrame:
    """Return the distinct (``code``, ``mapped_code``) pairs from the ``source`` to the ``target`` vocabulary.

    If ``level`` is given, each target code is rolled up to its ancestor at that hierarchy level (roots are
    level 1). Target codes above that level are dropped.
    """
    entries = ontology.filter(F.col("vocabulary") == source).select(
        *CODE_KEYS, F.explode("maps_to").alias("entry")
    )
    target_entries = entries.filter(
        (F.col("entry.vocabulary") == target) & F.col("entry.code").isNotNull()
    )
    crosswalk = target_entries.select(*CODE_KEYS, "entry.*").toDF(
        *CODE_KEYS, "mapped_vocabulary", "mapped_code"
    )
    if level is not None:
        ancestors = _get_ancestors_at_level(
            ontology.filter(F.col("vocabulary") == target), level
        ).toDF("mapped_code", "class")
        crosswalk = (
            crosswalk.join(ancestors, "mapped_code")
            .withColumn("mapped_code", F.col("class"))
            .select(crosswalk.columns)
        )
    return crosswalk.distinct()


def _get_ancestors_at_level(hierarchy: DataFrame, level: int) -> DataFrame:
    """Map each code to itself or its ancestor at ``level``. Codes whose path ends in a long cycle are dropped."""
    paths = build_code_paths(hierarchy)
    candidates = paths.select(
        "code", F.try_element_at("path", F.lit(-level)).alias("class")
    )
    codes_at_level = paths.filter(F.size("path") == level).select(
        F.col("code").alias("class")
    )
    return candidates.join(codes_at_level, "class", "left_semi").select("code", "class")


def reverse_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Swap the source and target columns of a ``build_crosswalk`` result."""
    return crosswalk.select("mapped_vocabulary", "mapped_code", *CODE_KEYS).toDF(
        *crosswalk.columns
    )


def map_codes(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Join ``df`` to the crosswalk, returning one row per input row and ``mapped_code``. Unmapped rows are dropped."""
    return _join_on_standard_code(df, crosswalk, "inner").select(
        *df.columns, "mapped_vocabulary", "mapped_code"
    )


def translate_events(
    events: DataFrame, ontology: DataFrame, mappings: CodeMappings
) -> DataFrame:
    """Return one row per distinct translation of each event's code, preserving the original as ``source_code``.

    Events whose vocabulary is not in ``mappings`` keep their code. Other events without a translation are dropped.
    """
    crosswalks = union_all(
        _chain_crosswalks(ontology, source, steps) for source, steps in mappings.items()
    )
    joined = _join_on_standard_code(events, snapshot(crosswalks), "left")
    filtered_events = joined.filter(
        F.col("mapped_code").isNotNull() | ~F.col("vocabulary").isin(list(mappings))
    )
    translated_columns = {
        name: F.coalesce(f"mapped_{name}", name) for name in CODE_KEYS
    }
    return filtered_events.withColumns(
        {"source_code": F.col("code"), **translated_columns}
    ).select(*events.columns, "source_code")


def _chain_crosswalks(
    ontology: DataFrame, source: str, steps: str | Sequence[str | tuple[str, int]]
) -> DataFrame:
    """Compose the crosswalks from ``source`` through each of ``steps`` in order."""
    if not steps:
        raise ValueError(f"the mapping of {source!r} names no vocabulary")
    first_step, *remaining_steps = [steps] if isinstance(steps, str) else steps
    target, level = (first_step, None) if isinstance(first_step, str) else first_step
    crosswalk = build_crosswalk(ontology, source, target, level)
    if not remaining_steps:
        return crosswalk
    next_crosswalk = (
        _chain_crosswalks(ontology, target, remaining_steps)
        .drop("vocabulary")
        .withColumnRenamed("code", "via")
    )
    return (
        crosswalk.select(*CODE_KEYS, F.col("mapped_code").alias("via"))
        .join(next_crosswalk, "via")
        .drop("via")
        .distinct()
    )


def collect_mapped_codes_per_visit(
    events: DataFrame, crosswalk: DataFrame, output_column: str
) -> DataFrame:
    """Collect distinct mapped codes per visit and source table, with ``n_events`` and ``n_unmapped`` counts.

    The array in ``output_column`` is ordered by each code's first occurrence, and is empty if no event maps.
    """
    group_keys = [*VISIT_KEYS, "source_table"]
    targets = snapshot(
        crosswalk.groupBy(CODE_KEYS).agg(F.collect_set("mapped_code").alias("targets"))
    )
    mapped = _join_on_standard_code(events, targets, "left").select(
        *group_keys,
        *EVENT_ORDER,
        F.posexplode_outer("targets").alias("place", "target"),
    )
    event_count = F.count_if(F.zeroifnull("place") == 0)
    target_stats = mapped.groupBy(*group_keys, "target").agg(
        first_occurrence_key().alias("first"), event_count.alias("events")
    )
    is_mapped = F.col("target").isNotNull()
    return target_stats.groupBy(group_keys).agg(
        collect_in_order("target", "first", where=is_mapped).alias(output_column),
        F.sum("events").alias("n_events"),
        F.sum(F.when(is_mapped, 0).otherwise(F.col("events"))).alias("n_unmapped"),
    )


def rollup_hierarchy_counts(events: DataFrame, ontology: DataFrame) -> DataFrame:
    """Roll up event, visit and patient counts to every observed code and its ancestors, with each code's ``level``."""
    paths = build_code_paths(ontology)
    visit_code_counts = events.groupBy(*CODE_KEYS, *VISIT_KEYS).agg(
        F.count("*").alias("repeats")
    )
    exploded_paths = _join_on_standard_code(visit_code_counts, paths, "inner").select(
        "vocabulary",
        *VISIT_KEYS,
        "repeats",
        F.posexplode("path").alias("depth", "code"),
    )
    counts = exploded_paths.groupBy(CODE_KEYS).agg(
        F.sum("repeats").alias("n_events"),
        F.sum(F.when(F.col("depth") == 0, F.col("repeats")).otherwise(0)).alias(
            "n_direct"
        ),
        F.count_distinct("hadm_id").alias("n_visits"),
        F.count_distinct("subject_id").alias("n_patients"),
    )
    level = F.when(F.col("path").isNull(), 1).otherwise(F.size("path")).alias("level")
    return counts.join(paths, CODE_KEYS, "left").select(
        *CODE_KEYS, level, *counts.columns[len(CODE_KEYS) :]
    )
