"""Test tracing of replay chains that span many offset blocks."""

from collections import Counter

from tests.helpers import rows
from weirline.operators.chains import trace_chains
from weirline.plans.ordering import BLOCK_BITS

BLOCK_SIZE = 2**BLOCK_BITS


def test_traces_deep_wide_and_orphaned_chains(spark):
    deep_chain = [
        (0, n * BLOCK_SIZE, (n - 1) * BLOCK_SIZE if n else None) for n in range(70)
    ]
    wide_chain = [(1, 0, None), *((1, n * BLOCK_SIZE // 4, 0) for n in range(1, 30))]
    orphaned_chain = [
        (2, 5 * BLOCK_SIZE, BLOCK_SIZE),
        (2, 9 * BLOCK_SIZE, 5 * BLOCK_SIZE),
    ]
    dead_letters_df = spark.createDataFrame(
        deep_chain + wide_chain + orphaned_chain,
        "partition_id long, record_offset long, prior_offset long",
    )
    assert rows(trace_chains(dead_letters_df)) == Counter(
        [
            *(
                (0, offset, 0, depth, 70, False)
                for depth, (_, offset, _) in enumerate(deep_chain)
            ),
            *((1, offset, 0, min(offset, 1), 30, False) for _, offset, _ in wide_chain),
            (2, 5 * BLOCK_SIZE, 5 * BLOCK_SIZE, 0, 2, True),
            (2, 9 * BLOCK_SIZE, 5 * BLOCK_SIZE, 1, 2, True),
        ]
    )
