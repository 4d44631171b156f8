"""Composed jobs: store maintenance, end-to-end pipelines, commands and SQL views."""
