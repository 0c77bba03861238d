"""The staged jobs, the incremental merge and the catalog of every job as a function of (spark, folder)."""
