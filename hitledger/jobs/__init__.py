"""Batch jobs that maintain tables in a ``Store``.

Each run commits its changes atomically, so any job can be safely interrupted and rerun.
"""
