"""Readers and writers: stored tables, typed snapshot histories, crawl pages."""
