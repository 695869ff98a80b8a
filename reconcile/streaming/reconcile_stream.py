"""Reconcile a staging feed that arrives as a stream against a fixed origin table.

Pair counts are additive over staging rows.  A staging row with key k meets
the m(k) origin rows of its key, so it adds m(k) pairs, and for column c it
adds m(k) - l(k, c, v) differing pairs, where l counts the origin rows of k
whose value in c equals the row's value v (null equals null).  Most keys have
one origin row, or equal ones, so origin is folded to one row per key with m
and these values.  Only keys whose origin rows differ take a second table,
(key, column, value -> l).  Every micro-batch joins its rows to both
(stream-static joins) and a streaming aggregate keeps the running totals in
checkpointed state.  Rows may arrive
in any order, split in any way, and late rows count whenever they arrive.

The static side of a stream-static join is evaluated again for every
micro-batch, so the origin folds are written once when a run starts (next
to its checkpoint) and every micro-batch reads the written tables instead
of aggregating the whole origin table again.  They are written as tables
bucketed on exactly the join columns, so a micro-batch join shuffles only
the micro-batch; values join on a non-null encoding (a null flag followed by
the text) so that null matches null through plain equality.

Every micro-batch publishes the full current result as a version of its own
below the output folder, so readers (``published``) always find a complete
one, and replaying a batch after a restart writes the same version again.
Appended row outputs use the exactly-once file sink.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from reconcile.functions.columns import all_present, as_text, col, count_true, row_digest, value_key
from reconcile.operators.pairstats import only_keys

_RIGHT_ROWS = -2
_PAIRS = -1

BatchHook = Callable[[int], None]


def staging_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """A Parquet file source over ``folder``, optionally only files matching ``file_glob``.

    When ``folder`` is a pattern, ``base_path`` says below which folder the
    names of subfolders hold column values.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(folder)


def _texts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The keys and the compared values as text, ``_t<j>``."""
    return df.select(*[col(k) for k in keys], *[as_text(col(c), df.schema[c].dataType).alias(f"_t{j}") for j, c in enumerate(columns)])


def _cells(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """One row per compared value: the keys, ``kept``, the column's position ``_ci`` and the value's encoding ``_vk``."""
    cells = F.array(*[F.struct(F.lit(j).alias("_ci"), value_key(F.col(f"_t{j}")).alias("_vk")) for j in range(len(columns))])
    return rows.select(*[col(k) for k in keys], *kept, F.inline(cells))


def origin_keys(origin: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each full key with its origin rows, ``_m``, whether these are all equal, ``_alike``, and if so their values, ``_o<j>``."""
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"_t{j}") for j in range(len(columns))])
    rows = _texts(origin.where(all_present(keys)), keys, columns)
    folded = rows.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_m"), F.min(row).alias("_low"), F.max(row).alias("_high"))
    alike = F.col("_low").eqNullSafe(F.col("_high"))
    values = [F.when(alike, F.col("_low")[f"_t{j}"]).alias(f"_o{j}") for j in range(len(columns))]
    return folded.select(*[col(k) for k in keys], "_m", alike.alias("_alike"), *values)


def origin_values(origin: DataFrame, mixed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """How many origin rows of a key hold a value, ``_l``, by key, ``_ci`` and ``_vk``, for at least the ``mixed`` keys."""
    rows = only_keys(_texts(origin.where(all_present(keys)), keys, columns), mixed, keys)
    return _cells(rows, keys, columns).groupBy(*[col(k) for k in keys], "_ci", "_vk").agg(F.count(F.lit(1)).alias("_l"))


class StaticTables:
    """Tables that a run writes for its micro-batches to join, and deletes when it ends.

    Each is bucketed on the columns it is joined on, so a micro-batch join
    shuffles only the micro-batch.  They live in a database of their own below
    ``folder``; dropping it deletes the files too.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.database = spark, "reconcile_run_" + uuid.uuid4().hex[:16]
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{folder}/{self.database}'")
        self.count = 0

    def bucketed(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        self.count += 1
        name = f"{self.database}.side_{self.count}"
        buckets = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions", "200")))
        df.write.bucketBy(buckets, *on).sortBy(*on).saveAsTable(name)
        return self.spark.table(name)

    def __enter__(self) -> StaticTables:
        return self

    def __exit__(self, *error: object) -> None:
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")


def running_totals(
    origin: DataFrame,
    stream: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    static: StaticTables | None = None,
) -> DataFrame:
    """Streaming aggregate: one row per metric index with its running value.

    Index -2 counts staging rows, -1 counts pairs, j >= 0 counts pairs
    differing in the j-th compared column.  With ``static`` the origin folds
    are written there first and read back as the static side.
    """
    keys = list(keys)
    per_key = origin_keys(origin, keys, columns)
    if static is not None:
        per_key = static.bucketed(per_key, keys)
    mixed = per_key.where("not _alike").select(*[col(k) for k in keys], "_m")
    if static is not None:
        # Few keys are mixed, and each micro-batch looks for them twice.
        mixed = static.bucketed(mixed, keys)
    per_value = origin_values(origin, mixed, keys, columns)
    if static is not None:
        per_value = static.bucketed(per_value, [*keys, "_ci", "_vk"])

    def cell(index: int, value: Column) -> Column:
        return F.struct(F.lit(index).alias("_ci"), value.cast("bigint").alias("_value"))

    rows, m = _texts(stream, keys, columns), F.coalesce(F.col("_m"), F.lit(0))
    unequal = [F.when(F.col("_alike") & ~F.col(f"_t{j}").eqNullSafe(F.col(f"_o{j}")), m).otherwise(0) for j in range(len(columns))]
    cells = F.array(cell(_RIGHT_ROWS, F.lit(1)), cell(_PAIRS, m), *[cell(j, n) for j, n in enumerate(unequal)])
    counted = rows.join(per_key, keys, "left").select(F.inline(cells))
    # Rows that meet differing origin rows are compared value by value.
    single = _cells(only_keys(rows, mixed, keys).join(mixed, keys), keys, columns, ["_m"])
    missed = single.join(per_value, [*keys, "_ci", "_vk"], "left").select("_ci", (F.col("_m") - F.coalesce("_l", F.lit(0))).alias("_value"))
    return counted.unionByName(missed).groupBy("_ci").agg(F.sum("_value").cast("bigint").alias("_value"))


def _report_shape(left_rows: int, columns: Sequence[str]) -> Callable[[SparkSession, dict], DataFrame]:
    def shape(spark: SparkSession, totals: dict) -> DataFrame:
        rows = [(1, "rows", "left_rows", left_rows), (2, "rows", "right_rows", totals.get(_RIGHT_ROWS, 0)),
                (3, "rows", "matched_pairs", totals.get(_PAIRS, 0))]
        rows += [(4 + j, "diffs", c, totals.get(j, 0)) for j, c in enumerate(columns)]
        return spark.createDataFrame(rows, "position int, section string, metric string, value bigint")

    return shape


def _publish(current: DataFrame, output: str, batch_id: int) -> None:
    """Write the current result as one file of a new version; a replayed batch replaces its own."""
    current.coalesce(1).write.mode("overwrite").parquet(f"{output}/version={batch_id}")


def published(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete result below ``output``."""
    versions = spark.read.parquet(output)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream from its checkpoint until the available input is consumed."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_totals_stream(
    origin: DataFrame,
    stream: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    shape: Callable[[SparkSession, dict], DataFrame],
    output: str,
    checkpoint: str,
    on_batch: BatchHook | None = None,
) -> None:
    """Run the running-totals stream until the available input is consumed.

    After every micro-batch the current totals (one value per compared
    column plus two, a bound set by the schema) are read in full and
    ``shape`` turns them into the newest published version.  Reading them in
    full also makes every state partition commit.  ``on_batch`` runs after
    each publication with the batch id.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        values = {r["_ci"]: r["_value"] for r in batch.collect()}
        _publish(shape(batch.sparkSession, values), output, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    with StaticTables(stream.sparkSession, checkpoint + "_origin") as static:
        totals = running_totals(origin, stream, keys, columns, static)
        _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def stream_report(
    origin: DataFrame,
    stream: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output: str,
    checkpoint: str,
    on_batch: BatchHook | None = None,
) -> DataFrame:
    """Keep the summary report current while staging rows stream in."""
    left_rows = origin.count()
    run_totals_stream(origin, stream, keys, columns, _report_shape(left_rows, columns), output, checkpoint, on_batch)
    return published(stream.sparkSession, output)


def _diff_counts_shape(columns: Sequence[str]) -> Callable[[SparkSession, dict], DataFrame]:
    def shape(spark: SparkSession, totals: dict) -> DataFrame:
        schema = ", ".join(f"`{c}_diff` bigint" for c in columns)
        return spark.createDataFrame([tuple(totals.get(j, 0) for j in range(len(columns)))], schema)

    return shape


def stream_diff_counts(
    origin: DataFrame,
    stream: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output: str,
    checkpoint: str,
    on_batch: BatchHook | None = None,
) -> DataFrame:
    """Keep one row of per-column differing pair counts current."""
    run_totals_stream(origin, stream, keys, columns, _diff_counts_shape(columns), output, checkpoint, on_batch)
    return published(stream.sparkSession, output)


def _diff_pairs_shape(columns: Sequence[str]) -> Callable[[SparkSession, dict], DataFrame]:
    def shape(spark: SparkSession, totals: dict) -> DataFrame:
        rows = [(c, totals.get(j, 0)) for j, c in enumerate(columns)]
        return spark.createDataFrame(rows, "column_name string, diff_pairs bigint")

    return shape


def stream_diff_pairs(
    origin: DataFrame,
    stream: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output: str,
    checkpoint: str,
    on_batch: BatchHook | None = None,
) -> DataFrame:
    """Per compared column (column_name, diff_pairs), kept current."""
    run_totals_stream(origin, stream, keys, columns, _diff_pairs_shape(columns), output, checkpoint, on_batch)
    return published(stream.sparkSession, output)


def _origin_keys(origin: DataFrame, keys: Sequence[str]) -> DataFrame:
    return origin.where(all_present(keys)).select(*[col(k) for k in keys]).distinct().withColumn("_known", F.lit(True))


def stream_right_only(
    origin: DataFrame, stream: DataFrame, keys: Sequence[str], output: str, checkpoint: str
) -> DataFrame:
    """Append staging rows whose key origin does not know, exactly once.

    Uses the file sink, whose commit log makes appends exactly-once across
    restarts.
    """
    cols = [col(c) for c in stream.columns]
    with StaticTables(stream.sparkSession, checkpoint + "_origin") as static:
        known = static.bucketed(_origin_keys(origin, keys), keys)
        rows = stream.join(known, list(keys), "left").where(F.col("_known").isNull()).select(*cols)
        _run(rows.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint)
    return stream.sparkSession.read.parquet(output).select(*cols)


def stream_presence_by_group(
    origin: DataFrame,
    stream: DataFrame,
    keys: Sequence[str],
    group: str,
    output: str,
    checkpoint: str,
    on_batch: BatchHook | None = None,
) -> DataFrame:
    """Per group value: staging rows arrived and those without an origin partner."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, output, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    with StaticTables(stream.sparkSession, checkpoint + "_origin") as static:
        counts = (
            stream.join(static.bucketed(_origin_keys(origin, keys), keys), list(keys), "left")
            .groupBy(col(group))
            .agg(F.count(F.lit(1)).alias("right_rows"), count_true(F.col("_known").isNull()).alias("right_only_rows"))
        )
        _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return published(stream.sparkSession, output)


def stream_changed_keys(
    origin: DataFrame, stream: DataFrame, keys: Sequence[str], columns: Sequence[str], output: str, checkpoint: str
) -> DataFrame:
    """Keep the set of keys that have a differing pair; each is appended once, in the micro-batch that shows it.

    A staging row differs from one of its origin rows unless all origin rows
    of its key have its content.  So origin is folded to the smallest and
    largest content digest of each key, and each staging row is judged on its
    own, in any order.  The keys listed so far are the stream's state.  The
    file sink's commit log keeps a stop and restart from losing or repeating
    any.  Rows with a null key part never pair and leave the stream first.
    """
    names = [col(k) for k in keys]

    def contents(df: DataFrame) -> DataFrame:
        return df.where(all_present(keys)).select(*names, row_digest([(col(c), df.schema[c].dataType) for c in columns]).alias("_content"))

    with StaticTables(stream.sparkSession, checkpoint + "_origin") as static:
        folded = contents(origin).groupBy(*names).agg(F.min("_content").alias("_low"), F.max("_content").alias("_high"))
        judged = contents(stream).join(static.bucketed(folded, keys), list(keys))
        changed = judged.where("_low != _content or _high != _content").select(*names).dropDuplicates(list(keys))
        _run(changed.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint)
    return stream.sparkSession.read.schema(changed.schema).parquet(output)
