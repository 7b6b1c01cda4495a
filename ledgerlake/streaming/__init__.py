"""Structured Streaming loads that keep warehouse tables current as landings arrive."""
