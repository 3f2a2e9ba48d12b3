"""Feed analytics: object popularity, user activity and hourly patterns."""
