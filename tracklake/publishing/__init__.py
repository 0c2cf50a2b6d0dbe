"""Batch steps that publish results: marts, the song table, file exports and full pipeline runs."""
