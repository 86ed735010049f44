"""Structured Streaming jobs over folders of arriving Parquet files.

Each job reads its source folder with the table's declared schema, keeps
its progress in a checkpoint folder (so a stopped job restarts where it
left off, without losing or repeating rows) and maintains a sink table.
``start_*`` functions return the running query; ``run_*`` functions process
everything that has arrived and stop (``availableNow``), which is how a
scheduled catch-up run uses them.
"""
