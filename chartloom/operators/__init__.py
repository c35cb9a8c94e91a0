"""Reusable DataFrame transformations. They read no input tables and write only to the scratch directory."""
