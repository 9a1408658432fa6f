"""Readers and writers: raw exports, CSV dialects and warehouse tables."""
