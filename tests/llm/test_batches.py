import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidydesk.llm.batches import batch_column, map_batches

NUM_ROWS = 600_000


@pytest.mark.parametrize("as_column", [True, False])
def test_task_reads_all_input_before_emitting_output(spark, as_column):
    def make_timestamps(batch):
        time.sleep(0.02)
        return pa.array(np.full(len(batch), time.time()))

    def with_timestamp(df, name):
        if as_column:
            return df.withColumn(
                name,
                batch_column(
                    spark, lambda: make_timestamps, F.col(df.columns[-1]), "double"
                ),
            )
        schema = f"{df.schema.toDDL()}, {name} double"
        return map_batches(
            df,
            lambda batches: (
                batch.append_column(name, make_timestamps(batch)) for batch in batches
            ),
            schema,
        )

    result = with_timestamp(
        with_timestamp(spark.range(NUM_ROWS, numPartitions=1), "read"), "received"
    ).toArrow()
    assert result["id"].to_pylist() == list(range(NUM_ROWS))
    assert result["read"].to_numpy().max() < result["received"].to_numpy().min()
