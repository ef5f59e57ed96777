"""Storage layer: Parquet warehouse tables and shared scratch space for each run."""
