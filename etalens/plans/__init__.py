"""End-to-end jobs: each reads the order tables from a folder and runs one report or load."""
