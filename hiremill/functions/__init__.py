"""Column expressions: pure per-row logic that never shuffles and never starts a job."""
