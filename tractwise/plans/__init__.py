"""Jobs and analyses, organized into one package per subject area.

In each package, the topic modules contain DataFrame transformations, ``queries.py`` runs them on a
folder of input tables, and each ``.sql`` file defines the expected result of the same-named query.
"""
