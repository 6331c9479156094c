"""Landing the log as a stream and the summaries kept current from it."""
