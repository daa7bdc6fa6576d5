"""Runnable jobs over a warehouse folder: queries and the jobs that publish table sets."""
