"""Daily agendas and journals for many users, built on Spark from their service feeds."""
