"""Column-level building blocks: string extraction, JSON handling, matching and verdicts."""
