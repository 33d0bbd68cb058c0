"""Audits of the files that earlier runs have published."""
