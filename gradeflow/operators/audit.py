"""Constraint audit: duplicate keys, missing required values and orphan references.

The store declares keys, required columns and references but never enforces
them, so every query must tolerate violations; this job lists them.  Each table
is read once and dealt out by group, where its rows meet the group's slots;
repeated keys, missing values and orphans then come from one aggregate per key.
Rows are counted first, and large tables dealt out in parts of equal numbers of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.operators.common import ROWS_PER_PART, in_parts, key_text
from gradeflow.schemas import STORE_KEYS

# Required (NOT NULL) non-key columns per table.
REQUIRED = {
    "persons": ["name", "mail"],
    "exercises": ["release_date", "due_date"],
    "feedback": ["score", "created_at"],
    "task_results": ["points_awarded"],
    "group_malus": ["points_deducted"],
    "person_malus": ["points_deducted"],
}

# References: (table, referencing columns, referenced table, referenced columns).
REFERENCES = [
    ("tasks", ["exercise_num"], "exercises", ["exercise_num"]),
    ("feedback", ["exercise_num"], "exercises", ["exercise_num"]),
    ("group_malus", ["exercise_num"], "exercises", ["exercise_num"]),
    ("person_malus", ["exercise_num"], "exercises", ["exercise_num"]),
    ("persons", ["group_id"], "course_groups", ["group_id"]),
    ("task_results", ["group_id"], "course_groups", ["group_id"]),
    ("group_malus", ["group_id"], "course_groups", ["group_id"]),
    ("feedback", ["group_id", "reviewer_id"], "persons", ["group_id", "member_id"]),
    ("feedback", ["group_id", "reviewee_id"], "persons", ["group_id", "member_id"]),
    ("person_malus", ["group_id", "member_id"], "persons", ["group_id", "member_id"]),
    ("task_results", ["exercise_num", "task_id"], "tasks", ["exercise_num", "task_id"]),
]

_OUT = ["table_name", "rule", "ref", "key_text"]


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    counts = [tables[table].agg(F.lit(table).alias("name"), F.count(F.lit(1)).alias("n")) for table in STORE_KEYS]
    return {r.name: r.n for r in reduce(DataFrame.unionByName, counts).collect()}


def _groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Per group number: whether the group is stored, and the slots that its persons hold."""
    groups = tables["course_groups"].select("group_id", F.lit(True).alias("_stored"), F.lit(None).cast("string").alias("member_id"))
    slots = tables["persons"].select("group_id", F.lit(False).alias("_stored"), "member_id")
    return groups.unionByName(slots).groupBy("group_id").agg(F.max("_stored").alias("_stored"), F.collect_set("member_id").alias("_slots"))


def _findings(table: str, tables: dict[str, DataFrame], groups: DataFrame, n_rows: dict[str, int]) -> DataFrame:
    """Keys of a table held by several rows, without a required value, or referring to a row that is not stored."""
    rows, keys = tables[table], STORE_KEYS[table]
    references = [(cols, target, f"_known_{n}") for n, (t, cols, target, _) in enumerate(REFERENCES) if t == table]
    for cols, target, known in references:
        if "group_id" not in cols:
            stored = tables[target].select(*cols).distinct().withColumn(known, F.lit(True))
            if n_rows[target] > ROWS_PER_PART // 50:  # a smaller table is copied to the rows, or has too few keys to deal them out by
                n = n_rows[table] + n_rows[target]
                rows, stored = in_parts(rows, n, *cols), in_parts(stored, n, *cols)
            rows = rows.join(stored, cols, "left")
    if any("group_id" in cols for cols, _, _ in references):
        n = n_rows[table] + n_rows["persons"]
        rows = in_parts(rows, n, "group_id").join(in_parts(groups, n, "group_id"), "group_id", "left")
        for cols, target, known in references:
            if "group_id" in cols:
                rows = rows.withColumn(known, F.col("_stored") if target == "course_groups" else F.array_contains("_slots", F.col(cols[1])))
    else:
        rows = in_parts(rows, n_rows[table], *keys)
    broken = [(F.col(c).isNull(), "missing_value", c) for c in REQUIRED.get(table, [])]
    broken += [(~F.coalesce(F.col(known), F.lit(False)), "orphan", ",".join(cols)) for cols, _, known in references]
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[F.max(is_so).alias(f"_{n}") for n, (is_so, _, _) in enumerate(broken)])
    rules = [(F.col("_rows") >= 2, "duplicate_key", "")] + [(F.col(f"_{n}"), rule, ref) for n, (_, rule, ref) in enumerate(broken)]
    found = F.array_compact(F.array(*[F.when(is_so, F.struct(F.lit(rule).alias("rule"), F.lit(ref).alias("ref"))) for is_so, rule, ref in rules]))
    return per_key.select(F.lit(table).alias("table_name"), key_text(*keys).alias("key_text"), F.inline(found)).select(*_OUT)


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, rule, ref, key_text) violation over the eight tables."""
    n_rows, groups = _row_counts(tables), _groups(tables)
    return reduce(DataFrame.unionByName, [_findings(table, tables, groups, n_rows) for table in STORE_KEYS]).distinct()


def _sql_key(table: str, alias: str = "") -> str:
    pre = f"{alias}." if alias else ""
    return " || '|' || ".join(f"COALESCE(CAST({pre}{k} AS VARCHAR), '')" for k in STORE_KEYS[table])


def _audit_sql() -> str:
    parts = []
    for table, keys in STORE_KEYS.items():
        parts.append(
            f"SELECT '{table}', 'duplicate_key', '', {_sql_key(table)} FROM {table} "
            f"GROUP BY {', '.join(keys)} HAVING COUNT(*) >= 2"
        )
        for col in REQUIRED.get(table, []):
            parts.append(f"SELECT '{table}', 'missing_value', '{col}', {_sql_key(table)} FROM {table} WHERE {col} IS NULL")
    for table, cols, target, target_cols in REFERENCES:
        cond = " AND ".join(f"r.{t} = t.{c}" for c, t in zip(cols, target_cols))
        parts.append(
            f"SELECT '{table}', 'orphan', '{','.join(cols)}', {_sql_key(table, 't')} FROM {table} t "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target} r WHERE {cond})"
        )
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT * FROM (\n{body}\n) AS findings(table_name, rule, ref, key_text)"


# Reference SQL (DuckDB): NOT EXISTS and GROUP BY ... HAVING, built from the same rule lists.
AUDIT_CONSTRAINTS_SQL = _audit_sql()
