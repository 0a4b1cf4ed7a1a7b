"""Statistical models of returns and quotes."""
