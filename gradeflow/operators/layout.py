"""Grading tab layout: exercise, task count, member count and block extents per tab.

A grading tab has a group block (title in A1, header in row 3, one row per
group from row 4) and a member block (header in row 27, one row per group
from row 28).  A block ends at the first position whose first cell is not all digits; a row
that an export leaves out counts as blank and ends it too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.functions import cell, cell_count_until_last_filled, is_digits, trailing_number

TITLE_ROW = 1
TASK_HEADER_ROW = 3
GROUP_BLOCK_START = 4
MEMBER_HEADER_ROW = 27
MEMBER_BLOCK_START = 28


def infer_grading_layout(grading_rows: DataFrame) -> DataFrame:
    """One row per grading tab: source_id, exercise_num, n_tasks, n_members, n_group_rows, n_member_rows."""
    row = F.col("row_num")
    task_cells = F.size(F.filter(F.col("cells"), lambda x: x.contains("Task") & x.contains("Points")))
    rows = grading_rows.select(
        "source_id",
        "row_num",
        cell("cells", 0).alias("_c0"),
        F.when(row == TASK_HEADER_ROW, task_cells).alias("_tasks"),
        F.when(row == MEMBER_HEADER_ROW, cell_count_until_last_filled("cells")).alias("_k"),
    )
    upto = Window.partitionBy("source_id").orderBy("row_num").rowsBetween(Window.unboundedPreceding, 0)

    def in_block(start: int) -> Column:
        # a row belongs to its block if every position from the block's start up to it holds a row with digits
        good = is_digits("_c0") & (row >= start)
        return F.when(good & (F.count(F.when(good, 1)).over(upto) == row - start + 1), 1)

    marked = rows.withColumns({"_g": in_block(GROUP_BLOCK_START), "_m": in_block(MEMBER_BLOCK_START)})
    per_tab = marked.groupBy("source_id").agg(
        F.max(F.when(row == TITLE_ROW, F.col("_c0"))).alias("_title"),
        F.max("_tasks").alias("_tasks"),
        F.max("_k").alias("_k"),
        F.count("_g").alias("n_group_rows"),
        F.count("_m").alias("n_member_rows"),
    )
    return per_tab.select(
        "source_id",
        trailing_number(F.coalesce(F.col("_title"), F.lit(""))).alias("exercise_num"),
        F.coalesce(F.col("_tasks"), F.lit(0)).cast("bigint").alias("n_tasks"),
        F.greatest(F.floor((F.coalesce(F.col("_k"), F.lit(0)) - 1) / 2), F.lit(0)).cast("bigint").alias("n_members"),
        "n_group_rows",
        "n_member_rows",
    )


# Reference SQL (DuckDB, lists indexed from 1): a row is in its block if as many
# rows with digits stand between the block's start and it as there are positions.
INFER_GRADING_LAYOUT_SQL = r"""
WITH r AS (
    SELECT source_id, row_num, cells, regexp_full_match(COALESCE(cells[1], ''), '[0-9]+') AS good
    FROM grading_rows
),
sheets AS (SELECT DISTINCT source_id FROM r),
title AS (SELECT source_id, max(COALESCE(cells[1], '')) AS a1 FROM r WHERE row_num = 1 GROUP BY source_id),
tasks AS (
    SELECT source_id, max(len(list_filter(cells, lambda x: contains(x, 'Task') AND contains(x, 'Points')))) AS n
    FROM r WHERE row_num = 3 GROUP BY source_id
),
width AS (
    SELECT source_id,
           max(COALESCE(list_max(list_transform(range(1, len(cells) + 1),
                                                lambda i: CASE WHEN COALESCE(cells[i], '') <> '' THEN i ELSE 0 END)), 0)) AS k
    FROM r WHERE row_num = 27 GROUP BY source_id
),
grp AS (
    SELECT a.source_id, count(*) AS n FROM r a
    WHERE a.row_num >= 4 AND a.good
      AND a.row_num - 3 = (SELECT count(*) FROM r b WHERE b.source_id = a.source_id AND b.row_num BETWEEN 4 AND a.row_num AND b.good)
    GROUP BY a.source_id
),
mem AS (
    SELECT a.source_id, count(*) AS n FROM r a
    WHERE a.row_num >= 28 AND a.good
      AND a.row_num - 27 = (SELECT count(*) FROM r b WHERE b.source_id = a.source_id AND b.row_num BETWEEN 28 AND a.row_num AND b.good)
    GROUP BY a.source_id
)
SELECT s.source_id,
       TRY_CAST(NULLIF(regexp_extract(COALESCE(t.a1, ''), '([0-9]+)$', 1), '') AS BIGINT) AS exercise_num,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS n_tasks,
       CAST(greatest((COALESCE(w.k, 0) - 1) // 2, 0) AS BIGINT) AS n_members,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS n_group_rows,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS n_member_rows
FROM sheets s
LEFT JOIN title t ON t.source_id = s.source_id
LEFT JOIN tasks k ON k.source_id = s.source_id
LEFT JOIN width w ON w.source_id = s.source_id
LEFT JOIN grp g ON g.source_id = s.source_id
LEFT JOIN mem m ON m.source_id = s.source_id
"""
