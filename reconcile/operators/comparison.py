"""Compare two tables by key, column by column.

``Comparison(left, right, keys)`` is the centre of the library.  ``left`` is
the trusted table and ``right`` the table under test.  Every method returns a
lazy DataFrame built from built-in Spark operators, so Catalyst prunes
columns, pushes key filters into the scans and picks the join strategy.

Rules kept throughout:

* values compare null-safely: null equals null, null differs from any value,
  and the difference flag is never null;
* keys do not: a row with any null key part never pairs and is unmatched on
  its own side;
* duplicate keys multiply: m left rows and n right rows sharing a key make
  m*n pairs and all of them count;
* ``distinct=True`` removes whole-row repeats on each side before pairing;
  row totals still count every input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcile.functions.columns import all_present, as_text, col, comparable, count_true, differs
from reconcile.operators import causes, ordering, pairstats, realign
from reconcile.operators.schema import SchemaError, check_comparable, with_common_types
from reconcile.operators.tables import max_rows_per_key

RESERVED = {"side", "position", "column_name", "left_value", "right_value", "is_diff", "pairs", "any_diff"}

TOTALS = ["left_rows", "right_rows", "matched_pairs", "left_only_rows", "right_only_rows", "differing_pairs", "changed_keys", "unmatched_keys"]


class Comparison:
    """Two tables, their key and the columns to compare.

    ``columns`` defaults to the left table's non-key columns in left order;
    columns only the right table has are ignored.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str] | None = None,
        distinct: bool = False,
        left_prefix: str = "left_",
        right_prefix: str = "right_",
    ):
        self.keys = list(keys)
        if not self.keys:
            raise SchemaError("at least one key column is required")
        if len(set(self.keys)) != len(self.keys):
            raise SchemaError("key columns repeat")
        self.columns = [c for c in left.columns if c not in self.keys] if columns is None else list(columns)
        if set(self.columns) & set(self.keys):
            raise SchemaError("a key column cannot also be compared")
        check_comparable(left, right, self.keys, self.columns)
        self.left_prefix, self.right_prefix = left_prefix, right_prefix
        names = (
            self.keys
            + [left_prefix + c for c in self.columns]
            + [right_prefix + c for c in self.columns]
            + [c + "_diff" for c in self.columns]
        )
        if len(set(names)) != len(names):
            raise SchemaError("output column names clash; choose other prefixes")
        clash = set(self.keys) & RESERVED
        if clash:
            raise SchemaError("key names clash with output columns: " + ", ".join(sorted(clash)))
        self.left_input, self.right_input = left, right
        self.distinct = distinct
        # Whole-row repeats go first, over all input columns (staging-only
        # columns included), then the sides narrow to key + compared columns.
        lsrc = left.distinct() if distinct else left
        rsrc = right.distinct() if distinct else right
        self.left, self.right = with_common_types(lsrc, rsrc, self.keys + self.columns)
        self._types = {c: self.left.schema[c].dataType for c in self.columns}
        self._max_rows: int | None = None

    def max_rows_per_key(self) -> int:
        """Largest row count of any key on either side (one cheap pass, cached)."""
        if self._max_rows is None:
            self._max_rows = max_rows_per_key([self.left, self.right], self.keys)
        return self._max_rows

    def _small_groups(self) -> bool:
        return self.max_rows_per_key() <= realign.SINGLE_TASK_ROWS

    # ------------------------------------------------------------------ pairs

    def _side(self, df: DataFrame, prefix: str) -> DataFrame:
        return df.where(all_present(self.keys)).select(
            *[col(k) for k in self.keys],
            *[col(c).alias(prefix + c) for c in self.columns],
        )

    def matched(self) -> DataFrame:
        """Every pair of rows sharing a key: key, left_<c>..., right_<c>..."""
        return self._pairs(self.left, self.right)

    def _pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        lp, rp = self.left_prefix, self.right_prefix
        pairs = self._side(left, lp).join(self._side(right, rp), self.keys, "inner")
        return pairs.select(
            *[col(k) for k in self.keys],
            *[col(lp + c) for c in self.columns],
            *[col(rp + c) for c in self.columns],
        )

    def _flag(self, c: str) -> Column:
        t = self._types[c]
        return differs(comparable(col(self.left_prefix + c), t), comparable(col(self.right_prefix + c), t))

    def flags(self) -> DataFrame:
        """Per pair: the key and ``<c>_diff`` (0 equal, 1 different) per column."""
        return self.matched().select(
            *[col(k) for k in self.keys],
            *[self._flag(c).alias(c + "_diff") for c in self.columns],
        )

    def side_by_side(self) -> DataFrame:
        """Per pair: the key, all left values, all right values, all flags."""
        m = self.matched()
        return m.select(*[col(n) for n in m.columns], *[self._flag(c).alias(c + "_diff") for c in self.columns])

    def _long(self) -> DataFrame:
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    as_text(col(self.left_prefix + c), self._types[c]).alias("left_value"),
                    as_text(col(self.right_prefix + c), self._types[c]).alias("right_value"),
                    self._flag(c).alias("is_diff"),
                )
                for c in self.columns
            ]
        )
        return self.matched().select(*[col(k) for k in self.keys], F.inline(cells))

    def column_compare(self) -> DataFrame:
        """One row per pair and column: key, column_name, both values, is_diff."""
        return self._long()

    def column_diffs(self) -> DataFrame:
        """Like ``column_compare`` but only differing cells, without the flag."""
        return self._long().where(F.col("is_diff") == 1).drop("is_diff")

    def labeled_diffs(self, column: str) -> DataFrame:
        """Pairs differing in one column: key, left_<column>, right_<column>, typed."""
        if column not in self.columns:
            raise SchemaError(f"{column!r} is not a compared column")
        m = self.matched()
        return m.where(self._flag(column) == 1).select(
            *[col(k) for k in self.keys], col(self.left_prefix + column), col(self.right_prefix + column)
        )

    def key_lookup(self, **values) -> DataFrame:
        """Pairs whose key parts equal the given values; part of a key is enough.

        A list, tuple or set stands for any of its values.
        The filter is applied to both inputs before the join, so it reaches
        both scans as a pushed-down predicate.
        """
        unknown = [k for k in values if k not in self.keys]
        if unknown:
            raise SchemaError("not key columns: " + ", ".join(unknown))
        cond = F.lit(True)
        for k, v in values.items():
            cond = cond & (col(k).isin(list(v)) if isinstance(v, (list, tuple, set)) else col(k) == F.lit(v))
        return self._pairs(self.left.where(cond), self.right.where(cond))

    # -------------------------------------------------------------- presence

    def _keys_of(self, df: DataFrame) -> DataFrame:
        # Distinct keys first: the anti join then never meets a repeated key.
        return df.where(all_present(self.keys)).select(*[col(k) for k in self.keys]).distinct()

    def left_only(self) -> DataFrame:
        """Left input rows (all its columns) whose key has no right partner."""
        return self._one_sided(self.left_input, self.right_input)

    def right_only(self) -> DataFrame:
        """Right input rows (all its columns) whose key has no left partner."""
        return self._one_sided(self.right_input, self.left_input)

    def _one_sided(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        """Rows of ``rows`` without a partner in ``other``, in ``rows``' column order.

        Rows with a null key part never pair, so they skip the anti join
        instead of all hashing to one shuffle partition.
        """
        cols = [col(c) for c in rows.columns]
        present = all_present(self.keys)
        keyed = rows.where(present).join(self._keys_of(other), self.keys, "left_anti").select(*cols)
        return keyed.unionByName(rows.where(~present).select(*cols))

    def shared_columns(self) -> list[str]:
        rnames = set(self.right_input.columns)
        return [c for c in self.left_input.columns if c in rnames]

    def unmatched(self) -> DataFrame:
        """Rows of either side without a partner: ``side`` and the shared columns."""
        cols = self.shared_columns()
        lo = self.left_only().select(F.lit("left").alias("side"), *[col(c) for c in cols])
        ro = self.right_only().select(F.lit("right").alias("side"), *[col(c) for c in cols])
        return lo.unionByName(ro)

    def _key_count_join(self) -> DataFrame:
        """Per-key row counts of both sides, full-outer joined on plain equality.

        Null key parts group as values within a side but never match across
        sides, so every null-bearing key stays one-sided.
        """
        kc = [col(k) for k in self.keys]
        lk = self.left_input.groupBy(*kc).agg(F.count(F.lit(1)).alias("_m"))
        rk = self.right_input.groupBy(*kc).agg(F.count(F.lit(1)).alias("_n"))
        cond = F.lit(True)
        for k in self.keys:
            cond = cond & (F.col(f"a.{k}") == F.col(f"b.{k}"))
        return lk.alias("a").join(rk.alias("b"), cond, "full")

    def unmatched_keys(self) -> DataFrame:
        """Distinct keys of unpartnered rows; identical null-bearing keys collapse.

        Works on per-key counts, so repeated keys never travel row by row.
        """
        j = self._key_count_join()
        has_l, has_r = F.col("a._m").isNotNull(), F.col("b._n").isNotNull()
        key = [F.when(has_l, F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in self.keys]
        return j.where(~(has_l & has_r)).select(*key).distinct()

    # ------------------------------------------------------------- counting

    def without_alike(self) -> Comparison:
        """The same comparison without most keys that have one row on each side, both equal.

        All differences remain, and several counts of them then pass over the
        other keys only.  Finding these runs at once.
        """
        _, left, right = pairstats.split_alike(self.left, self.right, self.keys, self.columns, keep=True)
        return Comparison(left, right, self.keys, self.columns, left_prefix=self.left_prefix, right_prefix=self.right_prefix)

    def key_stats(self, by: Sequence[str] | None = None) -> DataFrame:
        """Per shared key: ``pairs``, ``<c>_diff`` per column and ``any_diff``.

        ``by`` aggregates to a subset of the key columns instead (``[]`` for
        grand totals).  No pair is built; see :mod:`reconcile.operators.pairstats`.
        """
        return pairstats.pair_stats(self.left, self.right, self.keys, self.columns, by=by)

    def key_pairs(self) -> DataFrame:
        """Per shared key: ``pairs`` and ``any_diff`` alone, which takes no join."""
        return pairstats.key_pairs(self.left, self.right, self.keys, self.columns)

    def value_rewrites(self) -> DataFrame:
        """Which left value turns into which other right value, and how consistently."""
        return pairstats.value_rewrites(self.left, self.right, self.keys, self.columns)

    def difference_causes(self) -> DataFrame:
        """Per column and cause, the differing pairs; see :mod:`reconcile.operators.causes`."""
        rest = self.without_alike()
        return causes.difference_causes(rest.left, rest.right, self.keys, self.columns)

    def diff_counts(self) -> DataFrame:
        """One row: ``<c>_diff`` = number of pairs differing in c (0 when none)."""
        if not self.columns:
            return self.left.sparkSession.range(1).select()
        s = self.key_stats(by=[])
        return s.agg(
            *[F.coalesce(F.sum(col(c + "_diff")), F.lit(0)).cast("bigint").alias(c + "_diff") for c in self.columns]
        )

    def diff_counts_by_key(self) -> DataFrame:
        """Per shared key: the key and ``<c>_diff``, all-zero keys included."""
        s = self.key_stats()
        return s.select(*[col(k) for k in self.keys], *[col(c + "_diff") for c in self.columns])

    def changed_columns(self) -> DataFrame:
        """Columns with at least one differing pair: column_name, diff_count."""
        if not self.columns:
            return self.left.sparkSession.createDataFrame([], "column_name string, diff_count bigint")
        counts = self.diff_counts()
        cells = F.array(
            *[F.struct(F.lit(c).alias("column_name"), col(c + "_diff").alias("diff_count")) for c in self.columns]
        )
        return counts.select(F.inline(cells)).where(F.col("diff_count") > 0)

    def changed_keys(self) -> DataFrame:
        """Distinct keys with at least one pair differing in some column."""
        return self.key_pairs().where(F.col("any_diff") > 0).select(*[col(k) for k in self.keys])

    def clean_keys(self) -> DataFrame:
        """Distinct matched keys none of whose pairs differs."""
        return self.key_pairs().where(F.col("any_diff") == 0).select(*[col(k) for k in self.keys])

    def wide_diff(self) -> DataFrame:
        """Differing pairs as one wide table.

        Only columns that differ somewhere appear (one action decides which),
        as left_<c>, right_<c> in column order; a cell holds its values where
        that pair differs in c and is null otherwise.
        """
        changed = {r["column_name"] for r in self.changed_columns().collect()}
        keep = [c for c in self.columns if c in changed]
        lp, rp = self.left_prefix, self.right_prefix
        m = self.matched()
        if not keep:
            return m.where(F.lit(False)).select(*[col(k) for k in self.keys])
        any_flag = F.greatest(*[self._flag(c) for c in keep]) if len(keep) > 1 else self._flag(keep[0])
        cells = []
        for c in keep:
            hit = self._flag(c) == 1
            cells += [F.when(hit, col(lp + c)).alias(lp + c), F.when(hit, col(rp + c)).alias(rp + c)]
        return m.where(any_flag == 1).select(*[col(k) for k in self.keys], *cells)

    # --------------------------------------------------------- order checks

    def realigned(self) -> DataFrame:
        """Per key, column and position: sorted left and right values and is_diff."""
        return realign.realigned_pairs(self.left, self.right, self.keys, self.columns, self._small_groups())

    def realigned_counts(self, basis: str = "rows") -> DataFrame:
        """One row: differences per column that survive realignment.

        ``basis="rows"`` sorts each key's input values; ``basis="pairs"``
        sorts, per column, the two sides' values of the pairs that differ in
        that column, which is the realignment of an existing difference list.
        """
        by_col = self.realigned_counts_by_column(basis)
        return by_col.agg(
            *[
                F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("diff_count"))), F.lit(0)).cast("bigint").alias(c + "_diff")
                for c in self.columns
            ]
        )

    def realigned_counts_by_column(self, basis: str = "rows") -> DataFrame:
        """Per column (column_name, diff_count, _order) after realignment."""
        if basis == "rows":
            return realign.realigned_counts_by_column(self.left, self.right, self.keys, self.columns, self._small_groups())
        if basis != "pairs":
            raise ValueError(f"unknown basis {basis!r}")
        m = self.matched()
        # A key's differing pairs number up to the square of its rows.
        small = self.max_rows_per_key() ** 2 <= realign.SINGLE_TASK_ROWS
        parts = []
        for c in self.columns:
            hit = m.where(self._flag(c) == 1)
            lside = hit.select(*[col(k) for k in self.keys], col(self.left_prefix + c).alias(c))
            rside = hit.select(*[col(k) for k in self.keys], col(self.right_prefix + c).alias(c))
            one = realign.realigned_counts_by_column(lside, rside, self.keys, [c], small)
            parts.append(one.select("column_name", "diff_count", F.lit(len(parts)).alias("_order")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def lag_match_flags(self, offset: int = 1) -> DataFrame:
        """Per pair: ``<c>_lag_diff``, 0 when the right value equals the left
        value ``offset`` pairs earlier (or both current values are null).

        Pairs are ordered by key, then left values, then right values,
        ascending with nulls first.
        """
        return ordering.lag_match_flags(self.left, self.right, self.keys, self.columns, offset)

    def _lag_mismatches(self, offsets: Sequence[int]) -> DataFrame:
        """One row: ``<offset>_<j>``, the lag mismatches of column j, counted without building pairs."""
        alike, left, right = pairstats.split_alike(self.left, self.right, self.keys, self.columns, keep=True)
        excess = ordering.lag_corrections(alike, left, right, self.keys, self.columns, offsets)
        # Pairs of the first table don't differ.
        differing = pairstats.pair_stats(left, right, self.keys, self.columns, by=[]).drop("pairs", "any_diff")
        both = _one_row(differing, excess)
        return both.select(*[(col(c + "_diff") + col(f"{n}_{j}")).alias(f"{n}_{j}") for n in offsets for j, c in enumerate(self.columns)])

    def lag_match_counts(self, offset: int = 1) -> DataFrame:
        """One row: ``<c>_lag_diff`` summed over all pairs."""
        counts = self._lag_mismatches([offset])
        return counts.select(*[col(f"{offset}_{j}").alias(c + "_lag_diff") for j, c in enumerate(self.columns)])

    def shift_search(self, offsets: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
        """Lag mismatches per column for several offsets, marking the best.

        Output: column_name, offset, mismatches, is_best (smallest count of
        the column, ties to the smallest offset).
        """
        cells = [
            F.struct(F.lit(c).alias("column_name"), F.lit(int(n)).alias("offset"), col(f"{n}_{j}").alias("mismatches"))
            for j, c in enumerate(self.columns)
            for n in offsets
        ]
        best = Window.partitionBy("column_name").orderBy("mismatches", "offset")
        return self._lag_mismatches(offsets).select(F.inline(F.array(*cells))).withColumn("is_best", F.row_number().over(best) == 1)

    def report(self) -> DataFrame:
        """Summary table: position, section, metric, value.

        Section ``rows``: left_rows and right_rows count every input row
        (repeats and null keys included, ``distinct`` ignored); matched_pairs
        counts pairs.  Section ``diffs``: one metric per compared column with
        its number of differing pairs, zeros included.
        """
        return report_from(self.left_input, self.right_input, self.key_stats(by=[]), self.columns)

    def presence_counts(self) -> DataFrame:
        """One row: left_rows, right_rows, left_only_rows, right_only_rows, unmatched_keys.

        Each side is first reduced to row counts per key (null parts group
        as values), so repeated keys cost one row per key; a full outer join
        of the two count tables, on plain equality so null parts never
        match, yields every total in one aggregate.  Unmatched key tuples
        without a null part are distinct by construction; those with a null
        part can appear on both sides and are counted distinct.
        """
        j = self._key_count_join()
        has_l, has_r = F.col("a._m").isNotNull(), F.col("b._n").isNotNull()
        one_sided = ~(has_l & has_r)
        key = [F.when(has_l, F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")) for k in self.keys]
        has_null = F.lit(False)
        for part in key:
            has_null = has_null | part.isNull()
        return j.agg(
            F.coalesce(F.sum("a._m"), F.lit(0)).cast("bigint").alias("left_rows"),
            F.coalesce(F.sum("b._n"), F.lit(0)).cast("bigint").alias("right_rows"),
            F.coalesce(F.sum(F.when(~has_r, F.col("a._m"))), F.lit(0)).cast("bigint").alias("left_only_rows"),
            F.coalesce(F.sum(F.when(~has_l, F.col("b._n"))), F.lit(0)).cast("bigint").alias("right_only_rows"),
            (
                count_true(one_sided & ~has_null)
                + F.count_distinct(F.when(one_sided & has_null, F.struct(*key)))
            ).cast("bigint").alias("unmatched_keys"),
        )

    def summary_totals(self) -> DataFrame:
        """One row of totals for scorecards.

        left_rows, right_rows, matched_pairs, left_only_rows, right_only_rows,
        differing_pairs, changed_keys and unmatched_keys.
        """
        stats = self.key_pairs().agg(
            F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("matched_pairs"),
            F.coalesce(F.sum("any_diff"), F.lit(0)).cast("bigint").alias("differing_pairs"),
            count_true(F.col("any_diff") > 0).alias("changed_keys"),
        )
        return _one_row(self.presence_counts(), stats).select(*TOTALS)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row without a join.

    Each row turns into (name, value) cells; the union of all cells is
    folded back into one row by a global aggregate over a handful of rows.
    """
    names: list[str] = []
    parts = []
    for f in frames:
        names += f.columns
        cells = F.array(*[F.struct(F.lit(n).alias("_name"), F.col(n).cast("bigint").alias("_value")) for n in f.columns])
        parts.append(f.select(F.inline(cells)))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    return cells.agg(*[F.max(F.when(F.col("_name") == n, F.col("_value"))).alias(n) for n in names])


def report_from(left_input: DataFrame, right_input: DataFrame, key_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summary rows from row totals and per-key statistics."""
    lrows = left_input.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(1).alias("position"), F.lit("rows").alias("section"), F.lit("left_rows").alias("metric"), "value"
    )
    rrows = right_input.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(2).alias("position"), F.lit("rows").alias("section"), F.lit("right_rows").alias("metric"), "value"
    )
    sums = key_stats.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("_pairs"),
        *[F.coalesce(F.sum(col(c + "_diff")), F.lit(0)).cast("bigint").alias(f"_d{j}") for j, c in enumerate(columns)],
    )
    cells = [F.struct(F.lit(3).alias("position"), F.lit("rows").alias("section"), F.lit("matched_pairs").alias("metric"), F.col("_pairs").alias("value"))]
    cells += [
        F.struct(F.lit(4 + j).alias("position"), F.lit("diffs").alias("section"), F.lit(c).alias("metric"), F.col(f"_d{j}").alias("value"))
        for j, c in enumerate(columns)
    ]
    rest = sums.select(F.inline(F.array(*cells)))
    out = lrows.unionByName(rrows).unionByName(rest)
    return out.select(
        F.col("position").cast("int"), "section", "metric", F.col("value").cast("bigint")
    )
