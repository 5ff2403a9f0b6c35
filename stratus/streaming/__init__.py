"""Structured Streaming jobs: continuous ingest, upserted and running aggregates, and a
report kept current as deliveries arrive. Each job processes what is available and
stops (``availableNow``); run on a schedule or with a processing-time trigger for a
continuous service. Checkpoints and per-batch idempotent sinks make restarts safe."""
