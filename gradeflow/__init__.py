"""gradeflow: course grading and peer-feedback analytics on Spark.

The package turns spreadsheet exports of a course (roster, exercise calendar,
peer-feedback form, grading tabs) into keyed Parquet tables, merges repeated
loads deterministically, rolls points up from tasks to groups to students,
finds late, missing and low peer feedback and renders a points summary for
every group, all as DataFrame jobs.

Layout:

* ``functions``  column expressions shared by the jobs (cell access, parsing,
  number formatting);
* ``sources``    grid and store readers and writers (Parquet, CSV exports);
* ``operators``  the DataFrame-to-DataFrame jobs (loaders, merges, points,
  feedback, reports, audit);
* ``plans``      composed jobs: store maintenance, end-to-end pipelines from
  the sheets, the command-style queries and SQL views;
* ``streaming``  Structured Streaming versions of the rating merge and of the
  late-submission alerts;
* ``jobs``       one ready-to-run function per query taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
