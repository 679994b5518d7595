"""Readers of the job's inputs: tables, log stores, listings and documents."""
