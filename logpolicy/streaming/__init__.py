"""Structured Streaming jobs: keep current decisions, counts, daily costs, the labelled holdout
and the run report up to date while logs land."""
