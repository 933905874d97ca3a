"""Readers and writers: CSV scans with inferred or declared types, JSON record
checks, Parquet stage outputs, score files and ranking exports."""
