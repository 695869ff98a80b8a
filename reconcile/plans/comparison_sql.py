"""Reference SQL for a key-based comparison of two tables.

Builders return plain SQL (DuckDB dialect) that states what the comparison
jobs return for a given origin and staging relation, key and compared
columns.  Tests run the SQL over the same tables and compare results.  The
SQL pairs rows with a plain join; it is a statement of the result, not of
how the jobs run.
"""

from __future__ import annotations

from collections.abc import Sequence


class PairSQL:
    """SQL fragments for one origin/staging pair.

    ``origin`` and ``staging`` are relation expressions (a table name or a
    parenthesised query); they are bound as CTEs ``o0`` and ``s0``.
    """

    def __init__(self, origin: str, staging: str, key: Sequence[str], compared: Sequence[str], shared: Sequence[str]):
        self.key, self.compared, self.shared = list(key), list(compared), list(shared)
        self.with_ = f"WITH o0 AS (SELECT * FROM {origin}), s0 AS (SELECT * FROM {staging})"
        self.on = " AND ".join(f"o.{k} = s.{k}" for k in self.key)
        self.pairs = f"FROM o0 o JOIN s0 s ON {self.on}"
        self.keys_o = ", ".join(f"o.{k} AS {k}" for k in self.key)
        self.key_present = " AND ".join(f"{k} IS NOT NULL" for k in self.key)

    def _diff(self, c: str) -> str:
        return f"o.{c} IS DISTINCT FROM s.{c}"

    def report(self) -> str:
        rows = [
            "SELECT 1 AS position, 'rows' AS section, 'left_rows' AS metric, (SELECT count(*) FROM o0) AS value",
            "SELECT 2, 'rows', 'right_rows', (SELECT count(*) FROM s0)",
            f"SELECT 3, 'rows', 'matched_pairs', (SELECT count(*) {self.pairs})",
        ]
        rows += [
            f"SELECT {4 + j}, 'diffs', '{c}', (SELECT coalesce(sum(CASE WHEN {self._diff(c)} THEN 1 ELSE 0 END), 0) {self.pairs})"
            for j, c in enumerate(self.compared)
        ]
        body = "\nUNION ALL ".join(rows)
        return (
            f"{self.with_} SELECT CAST(position AS INTEGER) AS position, section, metric, CAST(value AS BIGINT) AS value "
            f"FROM ({body})"
        )

    def diff_counts(self) -> str:
        cols = ", ".join(
            f"CAST(coalesce(sum(CASE WHEN {self._diff(c)} THEN 1 ELSE 0 END), 0) AS BIGINT) AS {c}_diff" for c in self.compared
        )
        return f"{self.with_} SELECT {cols} {self.pairs}"

    def changed_columns(self) -> str:
        parts = "\nUNION ALL ".join(
            f"SELECT '{c}' AS column_name, CAST(coalesce(sum(CASE WHEN {self._diff(c)} THEN 1 ELSE 0 END), 0) AS BIGINT) AS diff_count {self.pairs}"
            for c in self.compared
        )
        return f"{self.with_} SELECT column_name, diff_count FROM ({parts}) WHERE diff_count > 0"

    def diff_export(self) -> str:
        parts = "\nUNION ALL ".join(
            f"SELECT {self.keys_o}, '{c}' AS column_name, o.{c} AS left_value, s.{c} AS right_value {self.pairs} WHERE {self._diff(c)}"
            for c in self.compared
        )
        return f"{self.with_} {parts}"

    def side_by_side(self) -> str:
        left = ", ".join(f"o.{c} AS left_{c}" for c in self.compared)
        right = ", ".join(f"s.{c} AS right_{c}" for c in self.compared)
        flags = ", ".join(f"CASE WHEN {self._diff(c)} THEN 1 ELSE 0 END AS {c}_diff" for c in self.compared)
        return f"{self.with_} SELECT {self.keys_o}, {left}, {right}, {flags} {self.pairs}"

    def changed_keys(self) -> str:
        anyd = " OR ".join(self._diff(c) for c in self.compared)
        return f"{self.with_} SELECT DISTINCT {self.keys_o} {self.pairs} WHERE {anyd}"

    def unmatched_keys(self) -> str:
        k = ", ".join(self.key)
        ko = ", ".join(f"o.{x}" for x in self.key)
        ks = ", ".join(f"s.{x}" for x in self.key)
        return (
            f"{self.with_} SELECT DISTINCT {k} FROM ("
            f"SELECT {ko} FROM o0 o WHERE NOT EXISTS (SELECT 1 FROM s0 s WHERE {self.on}) "
            f"UNION ALL SELECT {ks} FROM s0 s WHERE NOT EXISTS (SELECT 1 FROM o0 o WHERE {self.on}))"
        )

    def key_count_audit(self) -> str:
        k = ", ".join(self.key)
        on = " AND ".join(f"l.{x} = r.{x}" for x in self.key)
        lk = ", ".join(f"l.{x}" for x in self.key)
        return (
            f"{self.with_}, l AS (SELECT {k}, count(*) AS left_count FROM o0 WHERE {self.key_present} GROUP BY ALL), "
            f"r AS (SELECT {k}, count(*) AS right_count FROM s0 WHERE {self.key_present} GROUP BY ALL) "
            f"SELECT {lk}, left_count, right_count FROM l JOIN r ON {on} WHERE left_count <> right_count"
        )

    def _long(self, rel: str) -> str:
        k = ", ".join(self.key)
        return "\nUNION ALL ".join(
            f"SELECT {k}, '{c}' AS column_name, {c} AS value FROM {rel} WHERE {self.key_present}" for c in self.compared
        )

    def realigned(self) -> str:
        part = ", ".join(self.key + ["column_name"])
        on = " AND ".join(f"lo.{x} = ro.{x}" for x in self.key + ["column_name", "position"])
        keys = ", ".join(f"lo.{x}" for x in self.key)
        return (
            f"{self.with_}, lo AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY value ASC NULLS LAST) AS position "
            f"FROM ({self._long('o0')})), ro AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY value ASC NULLS LAST) AS position "
            f"FROM ({self._long('s0')})) SELECT {keys}, lo.column_name, CAST(lo.position AS INTEGER) AS position, "
            "lo.value AS left_value, ro.value AS right_value, "
            f"CASE WHEN lo.value IS NOT DISTINCT FROM ro.value THEN 0 ELSE 1 END AS is_diff FROM lo JOIN ro ON {on}"
        )

    def totals(self) -> str:
        return f"{self.with_} SELECT {self.scorecard_totals()}"

    def double_check(self) -> str:
        part = ", ".join(self.key + ["column_name"])
        on = " AND ".join(f"lo.{x} = ro.{x}" for x in self.key + ["column_name", "position"])
        sums = ", ".join(
            f"CAST(coalesce(sum(CASE WHEN column_name = '{c}' THEN is_diff END), 0) AS BIGINT) AS {c}_diff" for c in self.compared
        )
        return (
            f"{self.with_}, lo AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY value ASC NULLS LAST) AS position "
            f"FROM ({self._long('o0')})), ro AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY value ASC NULLS LAST) AS position "
            f"FROM ({self._long('s0')})), r AS (SELECT lo.column_name, CASE WHEN lo.value IS NOT DISTINCT FROM ro.value THEN 0 ELSE 1 END AS is_diff "
            f"FROM lo JOIN ro ON {on}) SELECT {sums} FROM r"
        )

    def scorecard_totals(self) -> str:
        anyd = " OR ".join(self._diff(c) for c in self.compared) or "false"
        k = ", ".join(self.key)
        ko = ", ".join(f"o.{x}" for x in self.key)
        ks = ", ".join(f"s.{x}" for x in self.key)
        return (
            f"(SELECT count(*) FROM o0) AS left_rows, (SELECT count(*) FROM s0) AS right_rows, "
            f"(SELECT count(*) {self.pairs}) AS matched_pairs, "
            f"(SELECT count(*) FROM o0 o WHERE NOT EXISTS (SELECT 1 FROM s0 s WHERE {self.on})) AS left_only_rows, "
            f"(SELECT count(*) FROM s0 s WHERE NOT EXISTS (SELECT 1 FROM o0 o WHERE {self.on})) AS right_only_rows, "
            f"(SELECT count(*) {self.pairs} WHERE {anyd}) AS differing_pairs, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {ko} {self.pairs} WHERE {anyd})) AS changed_keys, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM (SELECT {ko} FROM o0 o WHERE NOT EXISTS (SELECT 1 FROM s0 s WHERE {self.on}) "
            f"UNION ALL SELECT {ks} FROM s0 s WHERE NOT EXISTS (SELECT 1 FROM o0 o WHERE {self.on})))) AS unmatched_keys"
        )

    def listed_diffs(self) -> str:
        keys = ", ".join(f"o.{k}" for k in self.key)
        parts = "\nUNION ALL ".join(
            f"SELECT [{keys}] AS key_values, '{c}' AS column_name, o.{c} AS left_value, s.{c} AS right_value {self.pairs} WHERE {self._diff(c)}" for c in self.compared
        )
        return f"{self.with_} {parts}"

    def value_rewrites(self) -> str:
        parts = "\nUNION ALL ".join(
            f"SELECT '{c}' AS column_name, o.{c} AS left_value, s.{c} AS right_value, count(*) AS pairs, "
            f"CAST(sum(count(*)) OVER (PARTITION BY o.{c}) AS BIGINT) AS left_pairs {self.pairs} GROUP BY o.{c}, s.{c}"
            for c in self.compared
        )
        return f"{self.with_} SELECT * FROM ({parts}) WHERE left_value IS DISTINCT FROM right_value"

    def profiles(self) -> str:
        one = lambda what, table, c: f"(SELECT {what.format(c=c)} FROM {table})"
        parts = "\nUNION ALL ".join(
            f"SELECT '{c}' AS column_name, {one('count(*) FILTER ({c} IS NULL)', 'o0', c)} AS left_nulls, {one('count(*) FILTER ({c} IS NULL)', 's0', c)} AS right_nulls, "
            f"{one('count(DISTINCT {c})', 'o0', c)} AS left_distinct, {one('count(DISTINCT {c})', 's0', c)} AS right_distinct, "
            f"(SELECT count(DISTINCT {c}) FROM o0 WHERE {c} IN (SELECT {c} FROM s0)) AS shared_distinct, "
            f"{one('min({c})', 'o0', c)} AS left_min, {one('min({c})', 's0', c)} AS right_min, {one('max({c})', 'o0', c)} AS left_max, {one('max({c})', 's0', c)} AS right_max"
            for c in [*self.key, *self.compared]
        )
        return f"{self.with_} {parts}"

    def key_trial(self) -> str:
        """Figures of this key; every other compared column counts for a difference."""
        differs = " OR ".join(self._diff(c) for c in self.compared)
        lone = lambda a, b: f"(SELECT count(*) FROM {a}0 {a} WHERE NOT EXISTS (SELECT 1 FROM {b}0 {b} WHERE {self.on}))"
        return (
            f"{self.with_} SELECT {self.key} AS key_columns, (SELECT count(*) {self.pairs}) AS matched_pairs, {lone('o', 's')} AS left_only_rows, "
            f"{lone('s', 'o')} AS right_only_rows, (SELECT count(*) FROM (SELECT 1 {self.pairs} GROUP BY {', '.join('o.' + k for k in self.key)} HAVING count(*) > 1)) AS repeated_keys, "
            f"(SELECT count(*) {self.pairs} WHERE {differs}) AS differing_pairs"
        )
