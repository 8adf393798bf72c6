"""Shared Spark helpers for the text operators: input normalization, UDFs, result columns, sampling and staging."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from typing import Any, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.text import SLICE_BYTES, TextBuffer, iter_text_slices
from touchledger.runtime.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A broadcast hash table of this many IDs takes at most about 200 MB.
MAX_BROADCAST_IDS = 6_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that require unique document IDs.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept. If there are no
    duplicates, only the IDs are shuffled.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs
    row = F.struct("*")
    ranked_df = docs.select(
        "doc_id", row.alias("row"), F.struct("text", F.to_json(row)).alias("rank")
    )
    return (
        ranked_df.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8 bytes replaced by U+FFFD, for operators that work on characters."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def make_text_udf(
    func: Callable[[TextBuffer], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which takes a size-bounded slice of texts and returns one value per text."""
    return make_batch_udf(
        lambda batch: (
            func(texts) for _, texts in iter_text_slices(batch, slice_bytes)
        ),
        result_type,
    )


def make_batch_udf(
    func: Callable[[pa.Array], Iterator[pa.Array]], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which takes an Arrow batch and yields its results in any number of chunks."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()


class WorkerSingleton:
    """A bounded-size object built lazily once per Python worker and reused across tasks, along with its caches."""

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        state = self._slot.value
        if "built" not in state:
            state["built"] = pickle.loads(state["build"])()
        return state["built"]


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column with the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def pack_row(docs: DataFrame) -> DataFrame:
    """Return `text` and a `row` struct of all input columns, so intermediate columns cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def unpack_row(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Reverse `pack_row`. If given, `new_text` replaces `text`, and any `n_chars` column is updated for changed rows."""
    row = F.col("row")
    row_schema = df.schema["row"].dataType
    if new_text is not None:
        df = df.withColumn("new_text", new_text)
        row = row.withField("text", F.col("new_text"))
        if "n_chars" in row_schema.names:
            new_length = F.length("new_text").cast(row_schema["n_chars"].dataType)
            row = row.withField(
                "n_chars",
                F.when(F.expr("new_text != text"), new_length).otherwise(
                    F.col("row.n_chars")
                ),
            )
    return df.select(row.alias("row")).select("row.*")


def filter_documents_by_id(docs: DataFrame, allowlist_df: DataFrame) -> DataFrame:
    """Semi-join `docs` with `allowlist_df` on `doc_id`. Texts are shuffled only if the IDs are too many to broadcast."""
    ids_df = allowlist_df.select("doc_id")
    return docs.join(
        F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df,
        "doc_id",
        "semi",
    )


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the smallest `doc_id` hashes.

    A limit alone would collect `size` rows from every partition, so rows are prefiltered by a generous hash threshold.
    """
    id_hash = F.xxhash64("doc_id")
    hash_range = min(2**64, 2**64 * (2 * size + 100) // max(1, df.count()))
    return (
        df.where(id_hash <= hash_range - 2**63 - 1)
        .orderBy(id_hash, *df.columns)
        .limit(size)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and a 0/1 `label` for at most `max_rows` labelled documents, sampled by ID hash.

    Null labels and IDs are ignored, and conflicting labels resolve to 1. The corpus is scanned, not shuffled.
    """
    labelled_ids = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    labelled_ids = (
        labelled_ids.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_ids = materialize(hash_sample(labelled_ids, max_rows))
    sample_df = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return sample_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `df` in the shared scratch folder and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, folder=folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_summary(
    df: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize and return `summarize(df)`, staging `df` only until the summary has been written."""
    folder = create_scratch_folder(df.sparkSession, "stage")
    with scratch_scope(df.sparkSession):
        return stage(summarize(stage(df)), folder)
