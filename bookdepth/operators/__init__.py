"""DataFrame -> DataFrame operators over captured feeds, book logs and history."""
