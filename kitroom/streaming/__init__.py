"""Streaming jobs.

A ``follow_*`` job ingests files that land in ``<inbox>/<table>`` and stores its tables and
checkpoint in ``output``. By default it processes the available files and exits, so it can run on a
schedule. With a trigger interval in ``every``, such as ``"1 minute"``, it keeps running. With
``rows_per_commit``, it processes a backlog in several ordered commits. ``replay`` runs the archived
tables of a data folder through the same jobs.
"""
