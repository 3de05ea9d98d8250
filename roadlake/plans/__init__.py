"""Queries and jobs built from the operators, one function of (spark, data folder) per query."""
