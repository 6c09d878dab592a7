"""Distributed training of online learners with iterative parameter mixing.

Following McDonald, Hall and Mann (2010), each shard trains its own copy of the global parameters,
and the copies are averaged to initialise the next epoch.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from swipelake.llm.arrays import to_list_array
from swipelake.llm.frames import (
    SAMPLE_FILES,
    group_by_shard,
    shuffle_cleanup,
    hash_shard,
    get_shard_count,
    checkpoint_with_metrics,
)

Learner = Callable[[np.ndarray, pa.Table, np.random.Generator], None]

_SHARD_BYTES = 8 << 20
_PARAMETERS_PER_PART = 1 << 16


def train_with_parameter_mixing(
    examples: DataFrame, parameters: np.ndarray, learner: Learner, epochs: int
) -> np.ndarray:
    """Return the float32 ``parameters`` after ``epochs`` passes over the deduplicated ``examples``.

    ``learner(parameters, examples, rng)`` updates a local copy in place, using a shard with about
    8 MB of ``text``. Examples are sharded and sorted by content hash, so the result does not depend
    on the input partitioning.
    """
    deduped = examples.distinct().coalesce(SAMPLE_FILES)
    hashed = deduped.withColumn("ticket", F.xxhash64(*examples.columns))
    hashed, metrics = checkpoint_with_metrics(
        hashed, size=F.sum(F.octet_length("text") + 1)
    )
    if metrics["size"] == 0:
        return parameters
    n_shards = get_shard_count(metrics["size"], _SHARD_BYTES)
    grouped = group_by_shard(
        hashed.select("*", hash_shard(n_shards, "ticket")), n_shards
    )
    for epoch in range(epochs):
        with shuffle_cleanup(examples.sparkSession):
            parameters = _run_epoch(grouped, parameters, learner, epoch)
    return parameters


def _run_epoch(
    shards: GroupedData, parameters: np.ndarray, learner: Learner, epoch: int
) -> np.ndarray:
    broadcast_params = shards.session.sparkContext.broadcast(parameters)

    def train_shard(examples: pa.Table) -> pa.Table:
        local_params = broadcast_params.value.copy()
        shard = examples["shard"][0].as_py()
        learner(
            local_params,
            examples.sort_by("ticket"),
            np.random.default_rng([epoch, shard]),
        )
        starts = np.arange(0, local_params.size, _PARAMETERS_PER_PART)
        values = to_list_array(
            local_params.ravel(), np.append(starts, local_params.size)
        )
        return pa.table(
            {"start": starts, "shard": np.full_like(starts, shard), "values": values}
        )

    def average_chunks(chunks: pa.Table) -> pa.Table:
        mean = np.stack(chunks.sort_by("shard")["values"].to_numpy()).mean(axis=0)
        return pa.table({"start": chunks["start"][:1], "values": [mean]})

    trained = shards.applyInArrow(
        train_shard, "start long, shard long, values array<float>"
    )
    averaged = trained.groupBy("start").applyInArrow(
        average_chunks, "start long, values array<float>"
    )
    chunks = averaged.toArrow().sort_by("start")["values"].to_numpy()
    broadcast_params.unpersist()
    return np.concatenate(chunks).reshape(parameters.shape)
