"""Reusable DataFrame operators: schema conformance, typed projection, key-based loads and web parsing."""
