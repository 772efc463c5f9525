"""Sources: input tables, raw JSON loads and file-tree scans."""

from tunedeck.sources.inputs import INPUT_TABLES, Inputs, read_input

__all__ = ["INPUT_TABLES", "Inputs", "read_input"]
