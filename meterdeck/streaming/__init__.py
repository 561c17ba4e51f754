"""Structured Streaming jobs over incoming Parquet files. All of them resume from a checkpoint."""
