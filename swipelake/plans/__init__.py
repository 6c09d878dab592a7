"""Batch jobs for extracting, ingesting and reporting on deliveries."""
