"""Sources and sinks: stored tables, the tweet topic, line archives, the tweet
store and its patch log, and JSON export."""
