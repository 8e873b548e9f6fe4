"""Feature builders and analytical operators, each a DataFrame -> DataFrame plan."""
