"""Streaming queries that update warehouse tables as files and daily reports arrive."""
