"""Structured Streaming jobs. Each run processes the available data and stops; the next resumes from there.

Corrections can arrive arbitrarily late and must still take precedence, so no watermark could safely evict state.
State is therefore kept in warehouse tables, where it can also be queried, rather than in a state store.
"""
