"""Reading the catalog and history, and the store that runs write to."""

from ragline.sources.tables import TableFolder, read_control, list_tables

__all__ = ["TableFolder", "read_control", "list_tables"]
