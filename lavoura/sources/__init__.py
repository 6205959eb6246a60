"""Readers and writers: landed tables, landed CSV files, file dialects, polygons, sinks."""
