"""Training-data preparation: language, duplicates, leaks, personal data, mixing, chats."""
