"""Batch jobs that validate their inputs, chain operators and write results to the given directories."""
