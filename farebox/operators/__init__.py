"""DataFrame-to-DataFrame operators: cleaning, summaries, dashboard tables and demand."""
