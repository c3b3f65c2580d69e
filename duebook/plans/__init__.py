"""Read-only reports, one package per subject.

Each report is a function of a session and a source, which is a folder of extracts or ``Books``,
and returns a DataFrame. Its further parameters are keywords with defaults.
"""
