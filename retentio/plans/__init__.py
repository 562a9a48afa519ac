"""Runnable reports and jobs over a folder of source tables."""
