"""Warehouse builds, reports, audits and pipelines expressed as DataFrame plans."""
