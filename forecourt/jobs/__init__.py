"""Restartable batch jobs that read input tables and publish into a warehouse."""
