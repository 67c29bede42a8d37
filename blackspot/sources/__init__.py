"""Readers and writers: raw exports, boundary releases, stored layers and reports."""
