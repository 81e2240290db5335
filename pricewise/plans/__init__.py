"""Composed plans: the shared frames of one reporting run, the runnable
reports, and the jobs that refresh stored results."""
