"""Statistical models trained on trades and bars."""
