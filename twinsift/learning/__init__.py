"""Matching rules learned from the data and from clerical review labels instead of being set by hand."""
