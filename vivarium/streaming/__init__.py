"""Incremental jobs over arriving manifest files and status edits.

Each job reads a folder (or glob) of Parquet files as a Structured Streaming
source, keeps its progress and state in a checkpoint folder, and maintains a
result table, so a stopped job resumes where it left off without losing or
double counting input."""
