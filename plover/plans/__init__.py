"""Jobs over stored tables: reports, summaries, metrics and maintenance."""
