"""Readers and writers: files, warehouse tables, databases and the message broker."""
