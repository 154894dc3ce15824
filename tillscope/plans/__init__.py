"""End-to-end jobs: read a folder of tables, run a report or publish a table."""
