"""Multi-step jobs that read and write layers: ingest, clean and merge,
reports, the end-to-end run, as-of and incremental recomputation."""
