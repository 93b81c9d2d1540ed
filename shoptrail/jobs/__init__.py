"""Batch jobs that run query plans and models and write the results to output directories."""
