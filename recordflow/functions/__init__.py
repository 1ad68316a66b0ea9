"""Column-level building blocks: text cleansing, JSON text, envelopes."""
