"""Readers and writers: price files, the bar feed, returns, holdings and reports."""
