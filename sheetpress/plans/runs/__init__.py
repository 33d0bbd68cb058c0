"""Runs that render and publish report pages."""
