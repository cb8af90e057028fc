"""Message-passing join for iterative graph algorithms that shuffles the edges only once."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from starsift.operators.balance import HotKeys
from starsift.sessions import Settings, estimated_bytes, with_settings

# Edges are partitioned across all cores, within these bounds on the stored bytes per task.
MIN_BYTES_PER_TASK = 256 << 10
MAX_BYTES_PER_TASK = 64 << 20

SendMessages = Callable[[DataFrame], DataFrame]


@contextmanager
def sending_along(
    links: DataFrame, like: DataFrame | None = None
) -> Iterator[SendMessages]:
    """Yield a function that sends each vertex's row along its out-edges, keyed by target ``id``.

    ``links`` holds (``source``, ``target``) edges, which are partitioned and sorted by source once
    and persisted, so each iteration shuffles only messages. Skewed source keys are salted. Size and
    hot keys are estimated from ``like``, an optional stored table with the same edges.
    """
    like = links if like is None else like
    hot_keys = HotKeys(like, "source")
    edges_by_source = (
        with_settings(
            hot_keys.scatter(links.withColumnRenamed("target", "id")),
            _get_copartition_settings(like),
        )
        .repartition(*hot_keys.join_keys)
        .sortWithinPartitions(*hot_keys.join_keys)
        .persist()
    )
    try:
        yield lambda vertices: edges_by_source.join(
            hot_keys.replicate(vertices.withColumnRenamed("id", "source")),
            hot_keys.join_keys,
        )
    finally:
        edges_by_source.unpersist()


def _get_copartition_settings(links: DataFrame) -> Settings:
    """Return Spark settings that keep edges, vertices and messages co-partitioned.

    Messages aggregated by target are then co-located with that vertex's out-edges for the next
    iteration. Adaptive query execution would break the co-partitioning and replan every iteration.
    """
    size_bytes = estimated_bytes(links)
    num_cores = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(size_bytes // MIN_BYTES_PER_TASK, num_cores),
        math.ceil(size_bytes / MAX_BYTES_PER_TASK),
        2,
    )
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        # Let all iterations reuse the same compiled codegen class.
        "spark.sql.codegen.useIdInClassName": False,
    }
