"""Queries and jobs over whole tables: analytics, reports, dataset generation, loads."""
