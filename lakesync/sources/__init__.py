"""Readers of the raw layer and of the parameter store."""
