"""Structured Streaming jobs that keep record tables and reports current as message files arrive."""
