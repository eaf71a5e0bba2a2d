"""Query plans: the jobs of the word-frequency service, each a function of (spark, folder)."""
