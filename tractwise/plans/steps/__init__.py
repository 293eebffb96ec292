"""Queries that expose the intermediate result of each pipeline step.

Use these to trace an incorrect published metric to the step that caused it. They add no logic
of their own: each calls the same function that the jobs use for that step.
"""
