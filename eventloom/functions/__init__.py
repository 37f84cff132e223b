"""Column-level building blocks: JSON record fields, ids, times, page envelopes."""
