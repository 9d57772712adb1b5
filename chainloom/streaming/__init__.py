"""Structured Streaming jobs that never drop late data or write duplicates after a restart.

Each job takes a lake and a streaming DataFrame and returns the started query. If `every` is a
trigger interval such as "15 minutes", the query keeps running; otherwise it processes the
available data and stops.

Duplicates can arrive arbitrarily late, which rules out event-time watermarks. The jobs therefore
deduplicate against their persisted tables instead of the state store.
"""
