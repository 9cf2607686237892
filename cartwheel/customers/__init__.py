"""Customer analytics: activity, value, and detection of bots and linked accounts."""
