"""Predefined jobs. Each takes a Spark session and an ``Archive`` directory, and returns its result.

Jobs that write tables use a new warehouse under ``spark.checkpoint.dir``, so runs are isolated from each
other. Given a warehouse ``root`` instead, a job resumes from its previous runs there: it appends only new
rows to silver and overwrites gold. Where a job's result can be expressed in DuckDB SQL, ``sql/`` contains the
reference query, and the tests compare the two.
"""
