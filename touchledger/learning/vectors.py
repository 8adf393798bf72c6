"""Turning rows per channel into MLlib feature vectors, and fitted coefficients back into rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchledger.operators.ordered import with_row_number
from touchledger.runtime.scratch import materialize


class ChannelVectorizer:
    """One dimension for each channel of a table. Vectors are sparse, so there may be many channels."""

    def __init__(self, rows: DataFrame):
        channels = materialize(rows.select("channel_name").distinct())
        numbered = with_row_number(channels, "place", ["channel_name"])
        self.positions = numbered.select(
            "channel_name", (F.col("place") - 1).cast("int").alias("position")
        )
        self.size = channels.count()

    def entries(self, rows: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
        """Gather rows that are unique in `by` and `channel_name` into a list of positions and values per group."""
        entries = F.sort_array(
            F.collect_list(F.struct("position", value.cast("double").alias("value")))
        )
        return (
            rows.join(self.positions, "channel_name")
            .groupBy(*by)
            .agg(entries.alias("entries"))
        )

    def vectors(self, rows: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
        """Like `entries`, as one `features` vector per group."""
        gathered = self.entries(rows, by, value)
        return gathered.select(
            *by,
            self._sparse(F.col("entries.position"), F.col("entries.value")).alias(
                "features"
            ),
        )

    def zero(self) -> Column:
        return self._sparse(F.array(), F.array())

    def as_rows(self, values: np.ndarray, name: str) -> DataFrame:
        """Return `channel_name` with that channel's entry of `values` as column `name`."""
        entries = pa.table(
            {"position": np.arange(self.size, dtype=np.int32), name: values}
        )
        return self.positions.join(
            self.positions.sparkSession.createDataFrame(entries), "position"
        ).drop("position")

    def _sparse(self, indices: Column, values: Column) -> Column:
        # No built-in function makes a sparse vector, but the JSON reader does, and without a Python worker.
        fields = {
            "type": F.lit(0),
            "size": F.lit(self.size),
            "indices": indices,
            "values": values,
        }
        stored = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "vector"
        )
        return F.from_json(
            F.to_json(F.struct(stored)),
            StructType([StructField("vector", VectorUDT())]),
        )["vector"]
