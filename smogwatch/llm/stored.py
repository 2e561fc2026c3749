"""Intermediate tables in the folder that all executors share."""

from smogwatch.sources.checkpoint import stored

__all__ = ["stored"]
