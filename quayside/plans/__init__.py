"""Scheduled jobs taking ``(spark, folder)``, their default run parameters and
the DuckDB reference SQL that states what each job returns."""
