"""End-to-end pipelines: building snapshots, answering request logs, serving searches."""
