"""The batch stages of the platform: bronze, silver, client history, gold and serving."""
