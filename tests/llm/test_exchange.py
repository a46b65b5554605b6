"""Tests that Exchange delivers each packed entry exactly once, in a single shuffle."""

import numpy as np
import pyarrow as pa

from civiclake.llm.exchange import Exchange
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

DTYPES = {"number": "<i4"}
NUM_SENDERS = 64
DESTINATIONS = np.array([-(2**63), *range(-31, 31), 2**63 - 1])


def run_exchange(spark, exchange):
    """Send one entry from each sender to each destination and return the received entries."""

    def unpack_group(group: pa.Table) -> pa.Table:
        numbers = exchange.unpack(group)["number"]
        destination = np.full(len(numbers), group["destination"][0].as_py())
        return pa.table({"destination": destination, "number": numbers})

    packed_table = pa.Table.from_batches(
        exchange.pack(DESTINATIONS, {"number": np.full(len(DESTINATIONS), sender)})
        for sender in range(NUM_SENDERS)
    )
    groups = exchange.deliver(spark.createDataFrame(packed_table))
    return groups.applyInArrow(unpack_group, "destination bigint, number int")


def test_delivers_each_entry_once_in_single_shuffle(spark):
    result_df = run_exchange(spark, Exchange(DTYPES))
    assert get_physical_plan(result_df).count("hashpartitioning") == 1
    assert collect_sorted_rows(result_df) == sort_rows(
        (destination, sender)
        for destination in DESTINATIONS.tolist()
        for sender in range(NUM_SENDERS)
    )


def test_pack_routes_directly_to_millions_of_destinations():
    exchange = Exchange(DTYPES)
    destinations = np.random.default_rng(0).integers(17_000_000, size=300_000)
    batch = exchange.pack(destinations, {"number": destinations})
    assert set(batch["destination"].to_pylist()) == set(destinations.tolist())
    assert exchange.unpack(pa.table(batch))["number"].tolist() == sorted(
        destinations.tolist()
    )


def test_pack_returns_empty_batch_for_empty_input():
    exchange = Exchange(DTYPES)
    empty = np.zeros(0, np.int64)
    batch = exchange.pack(empty, {"number": empty})
    assert (batch.num_rows, batch.schema) == (0, exchange.schema)
