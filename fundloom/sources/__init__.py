"""Readers and writers for warehouse tables, landed JSON documents, backups and databases."""
