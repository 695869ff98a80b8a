"""Statistics over matched pairs, counted without building the pairs.

Two rows pair when they share a key; a key with m rows on the left and n on
the right forms m*n pairs.  How many of them differ in a column follows from
value counts:

    differing pairs  =  m*n - sum over values v of  l(v) * r(v)

where l(v) and r(v) count the key's rows that hold v on each side (null is a
value here, because null equals null).  The same holds for whole rows.

Every key takes the same plan, however often it repeats:

1. ``equal_rows`` folds both tables in one aggregate into one row per key and
   distinct row content, with its count on each side.  A digest stands for the
   content, so whole rows are not shuffled;
2. from these, one aggregate per key gives the pairs and how many differ;
3. only the rows of keys with a difference are read again, and only the columns
   that vary within their key are unfolded into single values
   (``changed_values``).  Two copies of one table agree on most keys and values,
   so this part is small.

All aggregates combine before they shuffle.  Steps 1 and 3 shuffle by content
as well as key, so a key that holds a third of all rows spreads over many tasks.
Only keys with few pairs are unfolded where their rows already lie.

Rows of other keys stay out of the shuffle of step 3: a broadcast bitmap of
hashed keys tells for most rows that their key is not wanted (``_may_be_in``).
``split_alike`` finds the keys on which two tables agree from hashes alone, so
what compares two copies in several steps can leave these keys out first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcile.functions.columns import all_present, as_text, col, comparable, row_digest, value_key
from reconcile.session import shared_root

SAMPLING_BLOCK = 500_000_000
FILTER_BITS = 1 << 26  # of the bitmap of keys, a power of two: at most a million broadcast rows of 64 bits
LIGHT_PAIRS = 100_000  # one task may unfold all rows of a key with so many pairs


def _names(prefix: str, columns: Sequence[str]) -> list[str]:
    return [f"{prefix}{i}" for i in range(len(columns))]


def _total(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def _side(df: DataFrame, keys: Sequence[str], columns: Sequence[str], l: int, r: int) -> DataFrame:
    """The rows with a full key: ``_k<i>``, ``_c<j>`` and how often they count for either side, ``_l`` and ``_r``."""
    return df.where(all_present(keys)).select(
        *[col(k).alias(n) for k, n in zip(keys, _names("_k", keys))],
        *[comparable(col(c), df.schema[c].dataType).alias(n) for c, n in zip(columns, _names("_c", columns))],
        F.lit(l).cast("bigint").alias("_l"),
        F.lit(r).cast("bigint").alias("_r"),
    )


def _rows(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return _side(left, keys, columns, 1, 0).unionByName(_side(right, keys, columns, 0, 1))


def _sums() -> list[Column]:
    return [F.sum("_l").alias("_l"), F.sum("_r").alias("_r")]


def equal_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """One row per key and distinct content: ``_k<i>``, ``_content``, its rows on each side, ``_l`` and ``_r``.

    Rows with a null key part never pair and are left out.  The ``kept``
    columns stay readable, as ``_c<j>``.
    """
    rows = _rows(left, right, keys, columns)
    content = row_digest([(F.col(c), rows.schema[c].dataType) for c in _names("_c", columns)])
    return rows.groupBy(*_names("_k", keys), content.alias("_content"), *[f"_c{list(columns).index(c)}" for c in kept]).agg(*_sums())


def _key_sums(rows: DataFrame, K: Sequence[str]) -> DataFrame:
    """Per key: its rows on each side, ``_m`` and ``_n``, and its pairs of equal rows, ``_same``."""
    return rows.groupBy(*K).agg(F.sum("_l").alias("_m"), F.sum("_r").alias("_n"), F.sum(F.col("_l") * F.col("_r")).alias("_same"))


def _per_key(rows: DataFrame, K: Sequence[str]) -> DataFrame:
    """Per key on both sides: ``pairs`` and ``any_diff``, the pairs that differ somewhere.

    ``_same`` is read even where only ``pairs`` is wanted.  The sums are then
    those that find the changed keys, and Spark computes them once for both.
    """
    sums = _key_sums(rows, K)
    pairs = F.col("_m") * F.col("_n")
    return sums.where((pairs > 0) & (F.col("_same") >= 0)).select(*K, pairs.alias("pairs"), (pairs - F.col("_same")).alias("any_diff"))


def key_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The key columns, ``pairs`` and ``any_diff`` of every key on both sides, without a join."""
    K = _names("_k", keys)
    return _per_key(equal_rows(left, right, keys, columns), K).withColumnsRenamed(dict(zip(K, keys)))


def _hashed(names: Sequence[str]) -> Column:
    return F.xxhash64(*[col(n) for n in names])


def _bit(hashed: Column) -> Column:
    """The place of a key in the bitmap.

    A mask is never null.  With a remainder, which could be, Spark adds a null
    check to the fold that the bitmap comes from and computes that fold again.
    """
    return hashed.bitwiseAND(F.lit(FILTER_BITS - 1).cast("bigint"))


def _bitmap(hashes: DataFrame) -> DataFrame:
    """The keys whose hashes are in ``_hash`` as a bitmap: ``_word`` and its 64 bits, ``_mask``."""
    mask = F.bit_or(F.expr("shiftleft(1L, cast(_bit % 64 as int))")).alias("_mask")
    return hashes.select(_bit(F.col("_hash")).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(mask)


def _marked(rows: DataFrame, bitmap: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """``rows`` and a condition on them: whether the bit of the row's key is set.

    The condition depends on the key alone, so it never parts the rows of a key.
    """
    known = rows.withColumn("_bit", _bit(_hashed(keys))).withColumn("_word", F.shiftright("_bit", 6)).join(F.broadcast(bitmap), "_word", "left")
    return known, F.coalesce(F.getbit("_mask", (F.col("_bit") % 64).cast("int")) == 1, F.lit(False))


def _may_be_in(rows: DataFrame, listed: DataFrame, keys: Sequence[str], K: Sequence[str]) -> tuple[DataFrame, Column]:
    """``rows`` and a condition on them: false only if the row's key (``keys``) is not among the ``listed`` ones (``K``)."""
    return _marked(rows, _bitmap(listed.select(_hashed(K).alias("_hash"))), keys)


def _unlike(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Hashes of the left table's keys, ``_hash``, without keys that have one row on each side, both equal.

    Only numbers are shuffled: two equal rows cancel out in the 128 bits that
    stand for their key and content.
    """
    K = _names("_k", keys)
    rows = _rows(left, right, keys, columns)
    whole = row_digest([(F.col(c), rows.schema[c].dataType) for c in [*K, *_names("_c", columns)]])
    hashed = rows.select(_hashed(K).alias("_hash"), "_l", "_r", whole.alias("_whole"))
    rest = [F.bit_xor(F.xxhash64(F.lit(i), "_whole")).alias(f"_rest{i}") for i in range(2)]
    return hashed.groupBy("_hash").agg(*_sums(), *rest).where("_l > 0 and not (_l = 1 and _r = 1 and _rest0 = 0 and _rest1 = 0)").select("_hash")


def split_alike(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], keep: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Left rows whose only partner equals them and has no other partner, then the other rows of both tables.

    Each holds the keys and ``columns`` of rows with a full key.  All rows of a
    key are in the first table or all in the other two, where some keys of the
    first kind may be as well.  Two copies of one table agree on most keys, and
    what the right table holds for these need not be read again.  ``keep``
    checkpoints the bitmap that parts the tables, for use in several steps.
    """
    others = _bitmap(_unlike(left, right, keys, columns))
    if keep:
        shared_root(left.sparkSession)  # checkpoints go to the shared folder
        others = others.checkpoint(eager=True)
    names = [col(c) for c in [*keys, *columns]]
    before, among = _marked(left.where(all_present(keys)).select(*names), others, keys)
    after, among_right = _marked(right.where(all_present(keys)).select(*names), others, keys)
    return before.where(~among).select(*names), before.where(among).select(*names), after.where(among_right).select(*names)


def with_partners(rows: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``_partners`` to rows of the left table (key in ``_k<i>``), such that it adds up to the pairs that they form.

    Each row counts once where it lies.  Only rows of keys with no or several
    right rows are joined with their number, and come again with what is missing.
    """
    K = _names("_k", keys)
    counts = _key_sums(equal_rows(left, right, keys, columns), K)
    uneven = counts.where("_m > 0 and _n != 1 and _same >= 0").select(*K, (F.col("_n") - 1).alias("_more"))
    more = only_keys(rows, uneven, K).join(uneven, K).select(*rows.columns, F.col("_more").alias("_partners"))
    return rows.withColumn("_partners", F.lit(1).cast("bigint")).unionByName(more)


def changed_partners(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The keys with a difference, ``_k<i>``, and how many right rows each has, ``_partners``."""
    K = _names("_k", keys)
    return _key_sums(equal_rows(left, right, keys, columns), K).where("_m * _n > _same").select(*K, F.col("_n").alias("_partners"))


def only_keys(rows: DataFrame, listed: DataFrame, K: Sequence[str]) -> DataFrame:
    """Leave out most rows whose key is not among the ``listed`` ones, before a join that leaves out the rest."""
    known, among = _may_be_in(rows, listed, K, K)
    return known.where(among).select(*rows.columns)


def _values(rows: DataFrame, K: Sequence[str], columns: Sequence[str], kept: Sequence[str] = (), in_place: bool = False) -> DataFrame:
    """Rows unfolded into single values and counted: ``_k<i>``, ``kept``, ``_column`` (its position), ``_value`` as text, ``_l``, ``_r``.

    The ``kept`` columns have one value per key.  The key is grouped as one
    struct.  Spark then doesn't take the rows for grouped already after a join
    on the key, and deals them by value too.  With ``in_place`` they stay where
    the join put them, and columns that don't vary within the key are left out.
    """
    cells = F.array(
        *[F.struct(F.lit(j).alias("_column"), as_text(F.col(c), rows.schema[c].dataType).alias("_value")) for j, c in enumerate(_names("_c", columns))]
    )
    if in_place:
        varied = with_varied(rows, K, _names("_c", columns))
        single = varied.select(*K, *kept, "_l", "_r", "_varied", F.inline(cells)).where(F.get("_varied", F.col("_column")))
        return single.groupBy(*K, *kept, "_column", "_value").agg(*_sums())
    key = [F.struct(*K, *kept).alias("_key")] if K else []
    single = rows.select(*key, "_l", "_r", F.inline(cells))
    counted = single.groupBy(*(["_key"] if K else []), "_column", "_value").agg(*_sums())
    return counted.select(*(["_key.*"] if K else []), "_column", "_value", "_l", "_r")


def with_varied(rows: DataFrame, K: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``_varied``: for each of the ``columns``, whether the rows of the key hold more than one value there."""
    same_key = Window.partitionBy(*K)

    def varied(c: str) -> Column:
        text = as_text(F.col(c), rows.schema[c].dataType)
        filled = F.count(text).over(same_key)
        return ((filled > 0) & (filled < F.count(F.lit(1)).over(same_key))) | F.coalesce(F.min(text).over(same_key) != F.max(text).over(same_key), F.lit(False))

    return rows.withColumn("_varied", F.array(*[varied(c) for c in columns]))


def changed_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The rows of keys with a difference: ``_k<i>``, ``_c<j>``, the side, as 1 and 0 in ``_l`` and ``_r``, the key's ``pairs`` and right rows, ``_n``."""
    K = _names("_k", keys)
    changed = _key_sums(equal_rows(left, right, keys, columns), K).where("_m * _n > _same").select(*K, (F.col("_m") * F.col("_n")).alias("pairs"), "_n")
    rows = _rows(left, right, keys, columns)
    return only_keys(rows, changed, K).join(changed, K)


def changed_values(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The values that differ from another row's of their key, for keys with a difference.

    Columns: ``_k<i>``, ``_n`` (the key's right rows), ``_column`` (its
    position), ``_value`` as text, ``_l``, ``_r``.  A left value's differing
    pairs are ``_l * (_n - _r)``.
    """
    rows, K = changed_rows(left, right, keys, columns), _names("_k", keys)
    light = F.col("pairs") <= LIGHT_PAIRS
    return _values(rows.where(light), K, columns, ["_n"], in_place=True).unionByName(_values(rows.where(~light), K, columns, ["_n"]))


def _column_name(columns: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in columns])[F.col("_column")].alias("column_name")


def pair_stats(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], by: Sequence[str] | None = None
) -> DataFrame:
    """Pair counts per key, or per value of the key columns in ``by`` (``[]``: one row of totals).

    Columns: the key columns, ``pairs``, ``<column>_diff`` per compared
    column (pairs that differ null-safely in it) and ``any_diff`` (pairs that
    differ in at least one), all bigint.  Only keys on both sides count.
    """
    K, keys = _names("_k", keys), list(keys)
    B = K if by is None else [K[keys.index(b)] for b in by]
    rows = equal_rows(left, right, keys, columns)
    zero = F.lit(0).cast("bigint")
    parts = _per_key(rows, K).select(*B, "pairs", "any_diff", *[zero.alias(f"_d{j}") for j in range(len(columns))])
    if columns:
        differing = F.col("_l") * (F.col("_n") - F.col("_r"))
        parts = parts.unionByName(
            changed_values(left, right, keys, columns)
            .where("_l > 0")
            .select(
                *B,
                zero.alias("pairs"),
                zero.alias("any_diff"),
                *[F.when(F.col("_column") == j, differing).otherwise(zero).alias(f"_d{j}") for j in range(len(columns))],
            )
        )
    return parts.groupBy(*B).agg(
        _total(F.col("pairs")).alias("pairs"),
        *[_total(F.col(f"_d{j}")).alias(f"{c}_diff") for j, c in enumerate(columns)],
        _total(F.col("any_diff")).alias("any_diff"),
    ).withColumnsRenamed(dict(zip(K, keys)))


def pair_counts_by_left_value(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], column: str, form: Callable[[Column], Column], name: str
) -> DataFrame:
    """Pairs per ``form`` of the left row's value in a compared column: ``name``, ``pairs``, ``any_diff``."""
    K = _names("_k", keys)
    rows = equal_rows(left, right, keys, columns, kept=[column])
    value = F.when(F.col("_l") > 0, form(F.col(f"_c{list(columns).index(column)}")))
    folded = rows.groupBy(*K, value.alias(name)).agg(
        F.sum("_l").alias("_m"), F.sum("_r").alias("_n"), F.sum(F.col("_l") * F.col("_r")).alias("_same")
    )
    pairs = F.col("_m") * F.sum("_n").over(Window.partitionBy(*K))
    per_key = folded.select(name, "_same", pairs.alias("pairs")).where("pairs > 0")
    return per_key.groupBy(name).agg(_total(F.col("pairs")).alias("pairs"), _total(F.col("pairs") - F.col("_same")).alias("any_diff"))


def equal_form_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], form: Callable[[Column], Column]) -> DataFrame:
    """Per compared column: pairs whose values differ but share a normal form.

    ``form`` maps text to its normal form (for example trimmed and
    lower-cased) and runs once per distinct value of a changed key.  Pairs
    with a null value do not count.  Returns column_name and form_pairs, one
    row per column with such a pair.
    """
    values = changed_values(left, right, keys, columns).where("_value is not null")
    forms = (
        values.withColumn("_form", form(F.col("_value")))
        .groupBy(*_names("_k", keys), "_column", "_form")
        .agg((F.sum("_l") * F.sum("_r") - F.sum(F.col("_l") * F.col("_r"))).alias("_pairs"))
    )
    return forms.where("_pairs > 0").groupBy("_column").agg(_total(F.col("_pairs")).alias("form_pairs")).select(_column_name(columns), "form_pairs")


def value_rewrites(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Which left value meets which other right value, and how often.

    Columns: column_name, left_value, right_value, ``pairs`` (those with just
    these two values) and ``left_pairs`` (all pairs with that left value in
    the column, equal ones too).  Null is a value of its own.  Values combine
    once per key however many rows hold them, so no pair of rows is built.
    """
    K = _names("_k", keys)
    values = changed_values(left, right, keys, columns)
    before = values.where("_l > 0").select(*K, "_column", F.col("_value").alias("left_value"), "_l")
    after = values.where("_r > 0").select(*K, "_column", F.col("_value").alias("right_value"), "_r")
    changes = (
        before.join(after, [*K, "_column"])
        .where("not left_value <=> right_value")
        .groupBy("_column", "left_value", "right_value")
        .agg(_total(F.col("_l") * F.col("_r")).alias("pairs"))
        .withColumn("_known", value_key(F.col("left_value")))
    )
    # A left row forms as many pairs as its key has rows on the right.
    met = with_partners(_side(left, keys, columns, 1, 0), left, right, keys, columns).withColumn("_l", F.col("_partners"))
    totals = _values(met, [], columns)
    known = totals.select("_column", value_key(F.col("_value")).alias("_known"), F.col("_l").alias("left_pairs"))
    return changes.join(known, ["_column", "_known"]).select(_column_name(columns), "left_value", "right_value", "pairs", "left_pairs")


def sampled_pair_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Counts over a Bernoulli sample of pairs: one row, ``_n`` and ``_d<j>``.

    Every pair enters the sample independently with probability ``fraction``.
    The pairs are not built to be sampled: of P pairs the sample holds
    Binomial(P, fraction), and of these a column's differing pairs are
    Hypergeometric.  The draws go block by block over the numbered pairs,
    each block with its own random stream, so any number of pairs is drawn in
    the same way and the result depends on the seed alone.
    """
    differing = [f"{c}_diff" for c in columns]
    totals = pair_stats(left, right, keys, columns, by=[])
    blocks = totals.select("pairs", *[col(d).alias(f"_d{j}") for j, d in enumerate(differing)]).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("pairs") / SAMPLING_BLOCK)))
    )
    schema = ", ".join(f"{n} bigint" for n in ["_n", *_names("_d", columns)])
    drawn = blocks.mapInPandas(_draw(len(columns), fraction, seed), schema)
    return drawn.agg(*[_total(F.col(c)).alias(c) for c in drawn.columns])


def _draw(n_columns: int, fraction: float, seed: int) -> Callable:
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        for batch in batches:
            drawn = []
            for row in batch.itertuples(index=False, name=None):
                pairs, *differing, block = row
                rng = np.random.default_rng([seed, block])
                before = block * SAMPLING_BLOCK
                size = min(pairs - before, SAMPLING_BLOCK)
                sampled = rng.binomial(size, fraction)
                # Numbered per column with its differing pairs first.
                here = [min(max(d - before, 0), size) for d in differing]
                drawn.append([sampled, *[rng.hypergeometric(d, size - d, sampled) for d in here]])
            yield pd.DataFrame(drawn, columns=["_n", *[f"_d{j}" for j in range(n_columns)]])

    return run


def first_differing_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], per_column: int = 5) -> DataFrame:
    """Per column, the first ``per_column`` differing pairs in key order.

    Order: key columns, then left value, then right value (as text),
    ascending with nulls first.  Output: column_name, example_rank, the key
    columns, left_value, right_value.

    Only a key's k+1 smallest distinct values per side can reach its first k
    differing pairs: each left value equals at most one right value, and at
    most one left value differs from none.  Those values are combined, each
    combination as often as its pairs occur but at most k times.
    """
    K, k = _names("_k", keys), per_column
    values = changed_values(left, right, keys, columns)

    def smallest(count: str, name: str) -> DataFrame:
        order = Window.partitionBy(*K, "_column").orderBy(F.col("_value").asc_nulls_first())
        ranked = values.where(F.col(count) > 0).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k + 1)
        return ranked.select(*K, "_column", F.col("_value").alias(name), F.col(count).alias(name + "_rows"))

    differing = smallest("_l", "left_value").join(smallest("_r", "right_value"), [*K, "_column"]).where("not left_value <=> right_value")
    copies = F.least(F.col("left_value_rows") * F.col("right_value_rows"), F.lit(k)).cast("int")
    candidates = differing.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    order = [F.col(n).asc_nulls_first() for n in [*K, "left_value", "right_value"]]
    ranked = candidates.withColumn("example_rank", F.row_number().over(Window.partitionBy("_column").orderBy(*order)))
    return ranked.where(F.col("example_rank") <= k).select(
        _column_name(columns), "example_rank", *[F.col(n).alias(key) for n, key in zip(K, keys)], "left_value", "right_value"
    )
