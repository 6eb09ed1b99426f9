"""Statistical models of failures and demand."""
