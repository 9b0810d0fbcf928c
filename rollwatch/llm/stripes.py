"""Distributed storage for a model too large for one process, partitioned round-robin into *stripes*.

Each training data shard (``lot``) requests only the parameter rows it needs and sends its updated
copies back to be averaged. Each stripe processes shards in groups of bounded size, one task per
group, so the input to a task does not grow with the corpus.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.recfunctions import repack_fields
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, when

from rollwatch.llm.batches import Batches, map_batches, run_start_mask
from rollwatch.llm.log_bilinear import ParameterLayout, ParameterBlock
from rollwatch.llm.lots import Message, build_message, group_messages, unpack_field

REQUESTS_SCHEMA = "lot long, stripe long, places binary"
PARAMETER_BLOCKS_SCHEMA = f"{REQUESTS_SCHEMA}, records binary"
_STRIPES_SCHEMA = "stripe long, records binary"
_STRIPE_ROWS = 2**16
_LEAST_GROUP = 16


class ActiveShards(NamedTuple):
    """The number of shards training concurrently, and a column with each one's zero-based index."""

    count: int
    number: Column


class Striping:
    """Initializes, serves and averages the parameter stripes of a model with the given ``layout``."""

    def __init__(self, layout: ParameterLayout):
        self.layout = layout
        # Cap at the number of tokens so that every stripe has at least one weighted row.
        self.count = min(math.ceil(layout.n_rows / _STRIPE_ROWS), layout.n_tokens)
        # A group this size requests about as many rows from one stripe as one shard needs in total.
        self._group_size = max(self.count, _LEAST_GROUP)

    def untrained(self, tokens: DataFrame) -> DataFrame:
        """Build the initial stripes from the ``weight`` of each ``token``."""
        path = lit(None)
        for band_index, (band_tokens, _, levels) in enumerate(self.layout.bands):
            rows = (
                expr(f"{first_row} + (token - {band_tokens.start}) DIV {span}")
                for first_row, span in levels
            )
            band_path = array(lit(band_index), *rows)
            path = when(col("token") >= band_tokens.start, band_path).otherwise(path)
        return (
            tokens.select(explode(path).alias("row"), "weight")
            .groupBy("row")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("stripe", col("row") % self.count)
            .groupBy("stripe")
            .applyInArrow(lambda weights: self._new_stripe(weights), _STRIPES_SCHEMA)
        )

    def serve(
        self,
        stripes: DataFrame,
        requests: DataFrame,
        shards: ActiveShards,
        fields: Sequence[str],
    ) -> DataFrame:
        """Return one parameter block per request, with the given ``fields`` of the requested records."""
        requests, n_groups = self._in_groups(requests, shards)
        replicas = stripes.withColumn(
            "group", explode(sequence(lit(0), lit(n_groups - 1)))
        )
        messages = replicas.unionByName(requests, allowMissingColumns=True)
        return self._per_group(
            messages, n_groups, partial(self._send, fields), PARAMETER_BLOCKS_SCHEMA
        )

    def average(
        self, stripes: DataFrame, blocks: DataFrame, shards: ActiveShards
    ) -> DataFrame:
        """Return the stripes with each row set to the usage-weighted mean of its trained copies."""
        blocks, n_groups = self._in_groups(blocks, shards)
        if n_groups > 1:
            partial_means = self._per_group(
                blocks, n_groups, self._pool, PARAMETER_BLOCKS_SCHEMA
            )
            return self.average(
                stripes, partial_means, ActiveShards(n_groups, col("lot"))
            )
        messages = stripes.withColumn("group", lit(0)).unionByName(blocks, True)
        return self._per_group(messages, 1, self._update, _STRIPES_SCHEMA)

    def address(
        self, lot: int, rows: np.ndarray, records: Callable | None = None
    ) -> Batches:
        """Split a shard's ``rows`` by stripe into requests, or parameter blocks if given ``records``."""
        positions, stripes = np.divmod(rows, self.count)
        order = np.argsort(
            stripes.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(stripes[order]))[1:]
        ):
            payload = {} if records is None else {"records": records(indices).tobytes()}
            yield build_message(
                lot=lot,
                stripe=int(stripes[indices[0]]),
                places=positions[indices],
                **payload,
            )

    def open(self, block: Message, fields: Sequence[str]) -> ParameterBlock:
        """Deserialize a block served with ``fields`` into ascending row indices and their records."""
        rows = unpack_field(block, "places") * self.count + block["stripe"].as_py()
        record_dtype = repack_fields(self.layout.record[list(fields)])
        return rows, np.frombuffer(block["records"].as_buffer(), record_dtype)

    def _in_groups(
        self, messages: DataFrame, shards: ActiveShards
    ) -> tuple[DataFrame, int]:
        n_groups = math.ceil(shards.count / self._group_size)
        return (
            messages.withColumn("group", (shards.number % n_groups).cast("int")),
            n_groups,
        )

    def _per_group(
        self, messages: DataFrame, count: int, batch_fn: Callable, schema: str
    ) -> DataFrame:
        """Apply ``batch_fn`` to each (stripe, group) partition, with the stripe's own row sorted first."""
        partition_id = (col("stripe") * count + col("group")).cast("int")
        partitioned = messages.repartitionById(self.count * count, partition_id)
        return map_batches(
            partitioned.sortWithinPartitions("stripe", "group", "lot"), batch_fn, schema
        )

    def _new_stripe(self, weights: pa.Table) -> pa.Table:
        stripe = weights["stripe"][0].as_py()
        rows = np.arange(stripe, self.layout.n_rows, self.count)
        records = self.layout.untrained(rows, np.random.default_rng(stripe))
        records["weight"][weights["row"].to_numpy() // self.count] = weights[
            "weight"
        ].to_numpy()
        return pa.table(build_message(stripe=stripe, records=records.tobytes()))

    def _send(self, fields: Sequence[str], batches: Batches) -> Batches:
        for (stripe,), messages in group_messages(batches, "stripe"):
            records = repack_fields(self._records(next(messages))[list(fields)])
            for request in messages:
                shard_id = request["lot"].as_py()
                positions = unpack_field(request, "places")
                payload = records.take(positions).tobytes()
                yield build_message(
                    lot=shard_id, stripe=stripe, places=positions, records=payload
                )

    def _pool(self, batches: Batches) -> Batches:
        for (stripe, group), blocks in group_messages(batches, "stripe", "group"):
            positions, means = self._means(blocks)
            yield build_message(
                lot=group, stripe=stripe, places=positions, records=means.tobytes()
            )

    def _update(self, batches: Batches) -> Batches:
        for (stripe,), messages in group_messages(batches, "stripe"):
            records = self._records(next(messages)).copy()
            positions, means = self._means(messages)
            means["weight"] = records["weight"][positions]
            records[positions] = means
            yield build_message(stripe=stripe, records=records.tobytes())

    def _means(self, blocks: Iterator[Message]) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions used by any block and their weighted means, with total usage as weight."""
        stripe_size = math.ceil(self.layout.n_rows / self.count)
        vectors = np.zeros((stripe_size, self.layout.dimensions), np.float32)
        squares, weights = np.zeros((2, stripe_size))
        for block in blocks:
            positions = unpack_field(block, "places")
            records = self._records(block)
            vectors[positions] += records["vector"] * records["weight"][:, None]
            squares[positions] += records["squares"] * records["weight"]
            weights[positions] += records["weight"]
        (used,) = np.nonzero(weights)
        means = np.empty(len(used), self.layout.record)
        means["vector"] = vectors[used] / weights[used, None].astype(np.float32)
        means["squares"], means["weight"] = squares[used] / weights[used], weights[used]
        return used, means

    def _records(self, message: Message) -> np.ndarray:
        return np.frombuffer(message["records"].as_buffer(), self.layout.record)
