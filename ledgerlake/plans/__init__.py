"""Flows that chain operators into the scheduled jobs, and one entry point per job."""
