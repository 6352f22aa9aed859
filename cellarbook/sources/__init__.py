"""Readers for the raw inputs, each with a fixed schema and no inference."""
