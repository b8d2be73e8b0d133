"""Models trained on word counts: word ranks, topics, themes and sender groups."""
