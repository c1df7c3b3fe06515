"""Operators: cleaning, features, ranking, profiling, reports and KPIs."""
