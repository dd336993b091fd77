"""End-to-end jobs: read a folder of tables, run operators, store results."""
