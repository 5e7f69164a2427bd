"""Result counts aggregated by key, and analyses built on those summaries."""
