"""Read-only reports.

Each takes a session and a data folder, which is either a store or a plain folder of
``<table>.parquet`` files, and reads all its tables at one published state.
"""
