"""Entity resolution for entrants with missing ids or misspelt names."""
