"""Structured Streaming jobs: continuous bronze ingestion and crossover alerts."""
