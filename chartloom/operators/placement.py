"""Co-partitioning helpers that keep large RDDs in place across iterations, so only updates are shuffled."""

from __future__ import annotations

from pyspark import RDD


def route_to_partitions(pairs: RDD, n_partitions: int) -> RDD:
    """Partition a pair RDD, using each key as the partition ID."""
    return pairs.partitionBy(n_partitions, int)


def union_copartitioned(*rdds: RDD) -> RDD:
    """Union co-partitioned RDDs without a shuffle, concatenating matching partitions in argument order."""
    union = rdds[0].context.union(list(rdds))
    if union.getNumPartitions() != rdds[0].getNumPartitions():
        raise ValueError("the RDDs are not partitioned alike")
    return union
