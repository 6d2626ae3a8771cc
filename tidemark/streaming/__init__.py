"""Structured Streaming jobs: exports read as file streams with declared
schemas, checkpointed so that a stopped query resumes without loss or
repeats."""
