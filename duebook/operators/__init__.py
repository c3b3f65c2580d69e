"""Reusable DataFrame transformations shared by plans, jobs, streams and models."""
