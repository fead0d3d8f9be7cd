"""Readers and writers: table folders, versioned snapshots, chart pages, responses and CSV reports."""
