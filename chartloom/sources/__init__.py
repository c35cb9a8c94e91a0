"""Readers for hospital exports and storage for job outputs."""
