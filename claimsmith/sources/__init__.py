"""Readers of the raw feeds and writers of the clean zone, exports and warehouse tables."""
