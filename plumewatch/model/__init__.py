"""Per-series model computation that runs inside a task. Spark handles encoding, partitioning, sorting and storage."""
