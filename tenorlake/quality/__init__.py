"""Data quality: audits of files, feed and stored tables, and repairs of spot history."""
