"""Statistical models fitted to returns and features."""
