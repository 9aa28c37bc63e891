"""Readers and writers: warehouse tables, upload files, request logs and report exports."""
