"""Streaming applications and incremental batch jobs that apply domain logic to stored state."""
