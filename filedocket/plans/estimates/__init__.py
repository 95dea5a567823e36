"""Jobs that compute approximate feed-level statistics from compact summaries."""
