"""Requested content: methods, media types, hosts, categories, caching, trends and browsing paths."""
