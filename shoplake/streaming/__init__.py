"""Change capture with Structured Streaming: landing, decoding and applying the shop
database's change messages."""
