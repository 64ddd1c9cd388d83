"""Structured Streaming: the payment stream joined to an order snapshot, and
the jobs that keep the fact table and dashboard figures current."""
