"""Readers: the lake's tables, raw event files, snapshot parts, lookup pages, directories."""
