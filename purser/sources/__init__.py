"""Readers and writers: input tables, CSV manifests, submissions and stored results."""
