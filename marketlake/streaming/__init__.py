"""Structured Streaming jobs: file ingestion into bronze, continuous silver
maintenance and upserts, and running aggregates.

Every query reads files with a declared schema and a bound on files per
trigger, keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent per batch id, so a restarted query
resumes with new files only and a replayed batch changes nothing.
"""
