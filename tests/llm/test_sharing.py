from __future__ import annotations

import pyarrow as pa

from meterloom.llm.sharing import (
    ARROW_BATCH_BYTES_KEY,
    TEXT_BATCH_BYTES,
    limit_arrow_batch_size,
)


def test_limits_arrow_batch_size_without_splitting_texts(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    max_text_bytes = 2 * TEXT_BATCH_BYTES
    texts_df = session.range(0, 201, 1, 1).selectExpr(
        f"repeat('a', if(id = 0, {max_text_bytes}, 50000))"
    )

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch[0].to_pylist()))]})

    first_size, *other_sizes = (
        size
        for (size,) in texts_df.mapInArrow(measure_batch_sizes, "size bigint").collect()
    )
    assert (first_size, sum(other_sizes)) == (max_text_bytes, 200 * 50_000)
    assert max(other_sizes) <= TEXT_BATCH_BYTES + 50_000


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
