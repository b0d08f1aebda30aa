"""Warehouse jobs and reports, with one package per subject area.

In each package, ``queries`` provides entry points that take a session and a data directory,
and ``sql`` provides an independent SQL implementation of each exact result.
"""
