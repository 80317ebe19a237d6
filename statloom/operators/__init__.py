"""Reusable DataFrame transformations for the jobs in `statloom.plans`."""
